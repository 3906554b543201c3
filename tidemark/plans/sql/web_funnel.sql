-- uses: web_landed
WITH t AS (SELECT CAST(COALESCE(SUM(sessions), 0) AS DOUBLE) AS s,
                  COALESCE(SUM(sessions * (1 - bounce_rate)) FILTER (WHERE sessions IS NOT NULL AND bounce_rate IS NOT NULL), 0) AS e,
                  CAST(COALESCE(SUM(event_count), 0) AS DOUBLE) AS p
           FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT 1 AS step_no, 'sessions' AS step, s AS value, CAST(NULL AS DOUBLE) AS step_rate_pct FROM t
UNION ALL SELECT 2, 'engaged_sessions', e, CASE WHEN s <> 0 THEN 100.0 * e / s ELSE 0 END FROM t
UNION ALL SELECT 3, 'page_interactions', p, CASE WHEN e <> 0 THEN 100.0 * p / e ELSE 0 END FROM t
UNION ALL SELECT 4, 'conversions', 0.0, CASE WHEN p <> 0 THEN 0.0 ELSE 0 END FROM t
