-- uses: topups
WITH t AS (SELECT * FROM topups WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     g AS (SELECT package_code, count(*) AS topups, CAST(SUM(cash_amount_sgd) AS DECIMAL(22,2)) AS revenue_sgd,
                  count(DISTINCT user_id) AS buyers FROM t GROUP BY package_code)
SELECT package_code, topups, revenue_sgd, buyers,
       CASE WHEN SUM(revenue_sgd) OVER () <> 0 THEN 100.0 * CAST(revenue_sgd AS DOUBLE) / CAST(SUM(revenue_sgd) OVER () AS DOUBLE) ELSE 0 END AS revenue_share_pct
FROM g
