-- uses: web_landed
WITH c AS (SELECT CAST(COALESCE(SUM(sessions), 0) AS DOUBLE) AS sessions, CAST(COALESCE(SUM(total_users), 0) AS DOUBLE) AS users,
                  CAST(COALESCE(SUM(new_users), 0) AS DOUBLE) AS new_users, CAST(COALESCE(SUM(screen_page_views), 0) AS DOUBLE) AS page_views,
                  avg(bounce_rate) AS bounce_rate
           FROM web_landed WHERE date_day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
     p AS (SELECT CAST(COALESCE(SUM(sessions), 0) AS DOUBLE) AS sessions, CAST(COALESCE(SUM(total_users), 0) AS DOUBLE) AS users,
                  CAST(COALESCE(SUM(new_users), 0) AS DOUBLE) AS new_users, CAST(COALESCE(SUM(screen_page_views), 0) AS DOUBLE) AS page_views,
                  avg(bounce_rate) AS bounce_rate
           FROM web_landed WHERE date_day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'),
     k AS (SELECT 'sessions' AS kpi, c.sessions AS cur, p.sessions AS prev FROM c, p
           UNION ALL SELECT 'users', c.users, p.users FROM c, p
           UNION ALL SELECT 'new_users', c.new_users, p.new_users FROM c, p
           UNION ALL SELECT 'page_views', c.page_views, p.page_views FROM c, p
           UNION ALL SELECT 'bounce_rate', c.bounce_rate, p.bounce_rate FROM c, p
           UNION ALL SELECT 'engagement_rate', 1 - c.bounce_rate, 1 - p.bounce_rate FROM c, p
           UNION ALL SELECT 'pages_per_session', CASE WHEN c.sessions <> 0 THEN c.page_views / c.sessions ELSE 0 END,
                            CASE WHEN p.sessions <> 0 THEN p.page_views / p.sessions ELSE 0 END FROM c, p)
SELECT kpi, cur AS current, prev AS previous, CASE WHEN prev <> 0 THEN 100.0 * (cur - prev) / prev END AS delta_pct FROM k
