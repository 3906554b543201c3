-- uses: web_landed
WITH t AS (SELECT COALESCE(SUM(new_users), 0) AS n, COALESCE(SUM(total_users), 0) AS t
           FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT 'new' AS user_type, n AS users, CASE WHEN t <> 0 THEN 100.0 * n / t ELSE 0 END AS share_pct FROM t
UNION ALL
SELECT 'returning', GREATEST(t - n, 0), CASE WHEN t <> 0 THEN 100.0 * GREATEST(t - n, 0) / t ELSE 0 END FROM t
