-- uses: dim_user, activity, user_daily_activity, account_state
WITH uda AS (SELECT * FROM user_daily_activity WHERE activity_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT 'dau_mau' AS section, 'avg_dau' AS label, (SELECT avg(n) FROM (SELECT count(*) AS n FROM uda GROUP BY activity_date)) AS value
UNION ALL
SELECT 'dau_mau', 'avg_mau', (SELECT avg(n) FROM (SELECT count(DISTINCT user_id) AS n FROM uda GROUP BY date_trunc('month', activity_date)))
UNION ALL
SELECT 'vps_bucket', CASE WHEN current_vps_live <= 0 THEN '0' WHEN current_vps_live = 1 THEN '1' WHEN current_vps_live <= 5 THEN '2-5' ELSE '6+' END,
       CAST(count(*) AS DOUBLE) FROM account_state GROUP BY 2
UNION ALL
SELECT 'activity_type', activity_type, CAST(count(*) AS DOUBLE) FROM activity
WHERE CAST(event_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 2
UNION ALL
SELECT 'weekly_signups', strftime(date_trunc('week', CAST(registration_ts AS DATE)), '%Y-%m-%d'), CAST(count(*) AS DOUBLE)
FROM dim_user WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 2
