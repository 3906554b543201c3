-- uses: dim_user, account_state, topups
WITH f AS (SELECT CAST(d.registration_ts AS DATE) AS registration_date, d.mobile_verified AS verified,
                  COALESCE(s.total_launch_count, 0) > 0 AS vps, p.user_id IS NOT NULL AS paid
           FROM dim_user d LEFT JOIN account_state s USING (user_id)
           LEFT JOIN (SELECT DISTINCT user_id FROM topups) p USING (user_id)
           WHERE CAST(d.registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     t AS (SELECT count(*) AS a, count(*) FILTER (WHERE verified) AS b, count(*) FILTER (WHERE vps) AS c,
                  count(*) FILTER (WHERE paid) AS d FROM f),
     r AS (SELECT 'signup_to_verified' AS step, 0 AS o, CASE WHEN a > 0 THEN 100.0 * b / a END AS rate FROM t
           UNION ALL SELECT 'verified_to_vps', 1, CASE WHEN b > 0 THEN 100.0 * c / b END FROM t
           UNION ALL SELECT 'vps_to_paid', 2, CASE WHEN c > 0 THEN 100.0 * d / c END FROM t),
     best AS (SELECT step FROM r WHERE rate IS NOT NULL AND rate <= 100 ORDER BY rate, o LIMIT 1)
SELECT registration_date, count(*) AS signups, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE vps) AS with_vps, count(*) FILTER (WHERE paid) AS paid,
       (SELECT step FROM best) AS bottleneck_step
FROM f GROUP BY 1
