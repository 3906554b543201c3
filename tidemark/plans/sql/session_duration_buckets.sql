-- uses: web_landed
SELECT CASE WHEN average_session_duration < 10 THEN '0-10s' WHEN average_session_duration < 30 THEN '10-30s'
            WHEN average_session_duration < 60 THEN '30-60s' WHEN average_session_duration < 180 THEN '1-3min'
            WHEN average_session_duration < 600 THEN '3-10min' ELSE '10min+' END AS bucket,
       CAST(CASE WHEN average_session_duration < 10 THEN 1 WHEN average_session_duration < 30 THEN 2
            WHEN average_session_duration < 60 THEN 3 WHEN average_session_duration < 180 THEN 4
            WHEN average_session_duration < 600 THEN 5 ELSE 6 END AS INTEGER) AS bucket_order,
       COALESCE(SUM(sessions), 0) AS sessions, COALESCE(SUM(total_users), 0) AS users,
       CASE WHEN COALESCE(SUM(total_users), 0) <> 0 THEN COALESCE(SUM(event_count), 0) / SUM(total_users) ELSE 0 END AS events_per_user
FROM web_landed WHERE average_session_duration IS NOT NULL GROUP BY 1, 2
