-- uses: exec_daily
WITH t AS (SELECT SUM(impressions) AS i, SUM(clicks) AS c, SUM(installs) AS n, SUM(signups) AS s
           FROM exec_daily WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT 1 AS step_no, 'impressions' AS step, CAST(COALESCE(i, 0) AS BIGINT) AS value, CAST(NULL AS DOUBLE) AS step_rate_pct FROM t
UNION ALL SELECT 2, 'clicks', COALESCE(c, 0), CASE WHEN COALESCE(i, 0) <> 0 THEN 100.0 * c / i ELSE 0 END FROM t
UNION ALL SELECT 3, 'installs', COALESCE(n, 0), CASE WHEN COALESCE(c, 0) <> 0 THEN 100.0 * n / c ELSE 0 END FROM t
UNION ALL SELECT 4, 'signups', COALESCE(s, 0), CASE WHEN COALESCE(n, 0) <> 0 THEN 100.0 * s / n ELSE 0 END FROM t
