-- uses: web_landed
WITH d AS (SELECT date_day, COALESCE(SUM(sessions), 0) AS sessions, 1 - avg(bounce_rate) AS engagement_rate
           FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     n AS (SELECT *, row_number() OVER (ORDER BY date_day) AS rn, count(*) OVER () AS n FROM d),
     h AS (SELECT avg(sessions) FILTER (WHERE rn <= floor(n / 2)) AS s1, avg(sessions) FILTER (WHERE rn > floor(n / 2)) AS s2,
                  avg(engagement_rate) FILTER (WHERE rn <= floor(n / 2)) AS e1, avg(engagement_rate) FILTER (WHERE rn > floor(n / 2)) AS e2,
                  min(sessions) AS smin, max(sessions) AS smax, min(engagement_rate) AS emin, max(engagement_rate) AS emax FROM n)
SELECT date_day, sessions, engagement_rate,
       CASE WHEN smax = smin THEN 0 ELSE (sessions - smin) / (smax - smin) END AS sessions_scaled,
       CASE WHEN emax = emin THEN 0 ELSE (engagement_rate - emin) / (emax - emin) END AS engagement_scaled,
       CASE WHEN COALESCE(s2 > s1, FALSE) AND COALESCE(e2 > e1, FALSE) THEN 'healthy growth'
            WHEN COALESCE(s2 > s1, FALSE) THEN 'quality dilution'
            WHEN COALESCE(e2 > e1, FALSE) THEN 'core audience' ELSE 'declining' END AS diagnosis
FROM n, h
