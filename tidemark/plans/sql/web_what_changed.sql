-- uses: web_landed
WITH r AS (SELECT *, date_day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' AS cur,
                  date_day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' AS prev FROM web_landed),
     t AS (SELECT CAST(COALESCE(SUM(sessions) FILTER (WHERE cur), 0) AS DOUBLE) AS sc,
                  CAST(COALESCE(SUM(sessions) FILTER (WHERE prev), 0) AS DOUBLE) AS sp,
                  avg(bounce_rate) FILTER (WHERE cur) AS bc, avg(bounce_rate) FILTER (WHERE prev) AS bp FROM r),
     src AS (SELECT session_source, CAST(COALESCE(SUM(sessions) FILTER (WHERE cur), 0) AS DOUBLE) AS c,
                    CAST(COALESCE(SUM(sessions) FILTER (WHERE prev), 0) AS DOUBLE) AS p,
                    count(*) FILTER (WHERE prev) AS pn, count(*) FILTER (WHERE cur) AS cn FROM r GROUP BY 1),
     top AS (SELECT * FROM src WHERE cn > 0 ORDER BY c DESC, session_source LIMIT 5),
     dev AS (SELECT device_category, CAST(COALESCE(SUM(sessions) FILTER (WHERE cur), 0) AS DOUBLE) AS c,
                    CAST(COALESCE(SUM(sessions) FILTER (WHERE prev), 0) AS DOUBLE) AS p FROM r GROUP BY 1),
     rows AS (SELECT 'sessions' AS kind, 'sessions' AS label, sc AS current, sp AS previous,
                     CASE WHEN sp <> 0 THEN 100.0 * (sc - sp) / sp END AS delta_pct, 10 AS th FROM t
              UNION ALL SELECT 'bounce', 'bounce_rate', bc, bp, CASE WHEN bp <> 0 THEN 100.0 * (bc - bp) / bp END, 5 FROM t
              UNION ALL SELECT 'source', session_source, c, p, CASE WHEN p <> 0 THEN 100.0 * (c - p) / p END, 20 FROM top WHERE pn > 0
              UNION ALL SELECT 'device', device_category, c, p, CASE WHEN p <> 0 THEN 100.0 * (c - p) / p END, 15 FROM dev)
SELECT kind, label, current, previous, delta_pct FROM rows WHERE abs(delta_pct) >= th
