-- uses: web_landed
WITH g AS (SELECT session_source, session_medium, COALESCE(SUM(sessions), 0) AS sessions, COALESCE(SUM(total_users), 0) AS users,
                  COALESCE(SUM(screen_page_views), 0) AS page_views, avg(bounce_rate) AS bounce_rate
           FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
             AND session_source IS NOT NULL AND session_medium IS NOT NULL GROUP BY 1, 2),
     top AS (SELECT * FROM g ORDER BY sessions DESC, session_source, session_medium LIMIT 20),
     q AS (SELECT quantile_cont(sessions, 0.75) AS q3 FROM top),
     s AS (SELECT top.*, CASE WHEN sessions <> 0 THEN page_views / sessions ELSE 0 END AS pages_per_session FROM top)
SELECT session_source, session_medium, sessions, users, bounce_rate, pages_per_session,
       CASE WHEN bounce_rate IS NOT NULL THEN LEAST((1 - bounce_rate) * pages_per_session * 20, 100) END AS quality_score,
       CASE WHEN sessions > q3 THEN CASE WHEN CASE WHEN bounce_rate IS NOT NULL THEN LEAST((1 - bounce_rate) * pages_per_session * 20, 100) END > 50 THEN 'Winner'
                                         WHEN CASE WHEN bounce_rate IS NOT NULL THEN LEAST((1 - bounce_rate) * pages_per_session * 20, 100) END > 30 THEN 'Monitor' ELSE 'Junk' END
            ELSE CASE WHEN CASE WHEN bounce_rate IS NOT NULL THEN LEAST((1 - bounce_rate) * pages_per_session * 20, 100) END > 60 THEN 'Scale' ELSE 'Standard' END END AS insight,
       CASE WHEN bounce_rate > 0.7 THEN 'mismatch' WHEN bounce_rate > 0.4 THEN 'partial' ELSE 'match' END AS intent_match
FROM s, q
