-- uses: dim_user, topups
WITH u AS (SELECT user_id, mobile_verified,
                  CASE WHEN registration_country_name IS NULL OR registration_country_name = '' THEN 'Unknown'
                       ELSE registration_country_name END AS country
           FROM dim_user WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     p AS (SELECT user_id, SUM(cash_amount_sgd) AS rev FROM topups
           WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     c AS (SELECT country, count(*) AS users, count(*) FILTER (WHERE mobile_verified) AS verified,
                  count(p.user_id) AS payers, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(22,2)) AS revenue_sgd
           FROM u LEFT JOIN p USING (user_id) GROUP BY country)
SELECT country, users, verified, payers, revenue_sgd,
       round(100.0 * verified / users, 1) AS verify_rate, round(100.0 * payers / users, 1) AS pay_rate,
       CASE WHEN payers > 0 THEN CAST(revenue_sgd AS DOUBLE) / payers ELSE 0 END AS arppu,
       CASE WHEN SUM(revenue_sgd) OVER () > 0 THEN 100.0 * CAST(revenue_sgd AS DOUBLE) / CAST(SUM(revenue_sgd) OVER () AS DOUBLE) ELSE 0 END AS revenue_share_pct
FROM c
