-- uses: dim_user
WITH c AS (SELECT CASE WHEN registration_country_name IS NULL OR registration_country_name = '' THEN 'Unknown'
                       ELSE registration_country_name END AS country, count(*) AS users
           FROM dim_user WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY users DESC, country) AS rk FROM c),
     tot AS (SELECT SUM(users) AS total, SUM(users) FILTER (WHERE rk <= 3) AS top3 FROM r)
SELECT CASE WHEN rk <= 8 THEN country ELSE 'Others' END AS country, SUM(users) AS users,
       100.0 * SUM(users) / ANY_VALUE(total) AS share_pct, 100.0 * ANY_VALUE(top3) / ANY_VALUE(total) AS top3_share_pct
FROM r, tot GROUP BY 1
