-- uses: dim_user, topups, web_landed
(SELECT 'revenue' AS metric, CAST(payment_ts AS DATE) AS peak_day, CAST(SUM(cash_amount_sgd) AS DOUBLE) AS value FROM topups
 WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 2 ORDER BY value DESC, peak_day LIMIT 1)
UNION ALL
(SELECT 'signups', CAST(registration_ts AS DATE), CAST(count(*) AS DOUBLE) AS value FROM dim_user
 WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 2 ORDER BY value DESC, 2 LIMIT 1)
UNION ALL
(SELECT 'sessions', date_day, CAST(COALESCE(SUM(sessions), 0) AS DOUBLE) AS value FROM web_landed
 WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 2 ORDER BY value DESC, 2 LIMIT 1)
