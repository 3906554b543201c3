-- uses: web_landed
WITH r AS (SELECT * FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     l AS (SELECT 'device' AS segment, device_category AS value, sessions, total_users FROM r
           UNION ALL SELECT 'medium_group', CASE WHEN session_medium IN ('cpc', 'ppc', 'paid_social', 'display') THEN 'paid'
                                                 WHEN session_medium = 'organic' THEN 'organic' ELSE 'other' END, sessions, total_users FROM r
           UNION ALL SELECT 'country', country, sessions, total_users FROM r),
     g AS (SELECT segment, value, COALESCE(SUM(sessions), 0) AS sessions, COALESCE(SUM(total_users), 0) AS users FROM l GROUP BY 1, 2)
SELECT segment, value, sessions, users,
       CASE WHEN SUM(sessions) OVER (PARTITION BY segment) <> 0 THEN 100.0 * sessions / SUM(sessions) OVER (PARTITION BY segment) ELSE 0 END AS share_pct,
       MAX(sessions) OVER (PARTITION BY segment) > 0.8 * SUM(sessions) OVER (PARTITION BY segment) AS concentrated
FROM g
