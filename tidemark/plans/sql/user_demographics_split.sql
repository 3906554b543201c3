-- uses: dim_user, account_state
WITH u AS (SELECT d.user_id, d.mobile_verified, COALESCE(s.total_points_earned_paid, 0) > 0 AS paying,
                  COALESCE(s.current_vps_live, 0) > 0 AS vps
           FROM dim_user d LEFT JOIN account_state s USING (user_id)
           WHERE CAST(d.registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     c AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE mobile_verified) AS verified_users,
                  count(*) FILTER (WHERE paying) AS paying_users, count(*) FILTER (WHERE vps) AS vps_users,
                  count(*) FILTER (WHERE mobile_verified AND paying) AS verified_paying FROM u)
SELECT *, CASE WHEN total_users > 0 THEN 100.0 * verified_users / total_users ELSE 0 END AS verified_pct,
       CASE WHEN total_users > 0 THEN 100.0 * paying_users / total_users ELSE 0 END AS paying_pct,
       CASE WHEN total_users > 0 THEN 100.0 * vps_users / total_users ELSE 0 END AS vps_pct
FROM c
