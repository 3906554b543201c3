-- uses: exec_daily
SELECT date_day, channel, SUM(spend) AS spend, SUM(revenue) AS revenue,
       CASE WHEN SUM(spend) <> 0 THEN SUM(revenue) / SUM(spend) ELSE 0 END AS roas
FROM exec_daily WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2
