-- uses: exec_daily
WITH t AS (SELECT COALESCE(SUM(spend), 0) AS spend, COALESCE(SUM(conversions), 0) AS conv FROM exec_daily
           WHERE channel_type = 'paid' AND date_day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
     r AS (SELECT 'conversions' AS target, conv AS actual, 500.0 AS target_value FROM t
           UNION ALL SELECT 'cpa', CASE WHEN conv <> 0 THEN spend / conv ELSE 0 END, 20.0 FROM t
           UNION ALL SELECT 'budget', spend, 10000.0 FROM t)
SELECT target, actual, target_value, 100.0 * actual / target_value AS pct_of_target,
       CASE target WHEN 'conversions' THEN CASE WHEN actual >= target_value THEN 'green' WHEN actual >= 0.8 * target_value THEN 'amber' ELSE 'red' END
                   WHEN 'cpa' THEN CASE WHEN actual <= target_value THEN 'green' WHEN actual <= 1.2 * target_value THEN 'amber' ELSE 'red' END
                   ELSE CASE WHEN actual <= 0.9 * target_value THEN 'green' WHEN actual <= target_value THEN 'amber' ELSE 'red' END END AS status
FROM r
