-- uses: dim_user, account_state, topups
WITH f AS (SELECT CAST(d.registration_ts AS DATE) AS reg, d.mobile_verified AS verified,
                  COALESCE(s.total_launch_count, 0) > 0 AS vps, p.user_id IS NOT NULL AS paid
           FROM dim_user d LEFT JOIN account_state s USING (user_id)
           LEFT JOIN (SELECT DISTINCT user_id FROM topups) p USING (user_id)),
     c AS (SELECT count(*) FILTER (WHERE reg BETWEEN DATE '2024-12-02' AND DATE '2024-12-31') AS s1,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AND verified) AS s2,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AND vps) AS s3,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AND paid) AS s4,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-11-02' AND DATE '2024-12-01') AS p1,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AND verified) AS p2,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AND vps) AS p3,
                  count(*) FILTER (WHERE reg BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AND paid) AS p4 FROM f),
     steps AS (SELECT 1 AS step_no, 'signup' AS step, s1 AS users, NULL AS before, p1 AS prev_users FROM c
               UNION ALL SELECT 2, 'verified', s2, s1, p2 FROM c
               UNION ALL SELECT 3, 'first_server', s3, s2, p3 FROM c
               UNION ALL SELECT 4, 'paid', s4, s3, p4 FROM c)
SELECT step_no, step, users,
       CASE WHEN before IS NULL THEN 100.0 WHEN before > 0 THEN 100.0 * users / before ELSE 0 END AS step_rate,
       CASE WHEN before IS NULL THEN 0 ELSE before - users END AS drop_off, prev_users,
       CASE WHEN prev_users > 0 THEN 100.0 * (users - prev_users) / prev_users END AS change_pct
FROM steps
