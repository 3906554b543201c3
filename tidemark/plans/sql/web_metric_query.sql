-- uses: web_landed
SELECT session_source, COALESCE(SUM(sessions), 0) AS sessions, COALESCE(SUM(total_users), 0) AS users, avg(bounce_rate) AS bounce_rate
FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1
