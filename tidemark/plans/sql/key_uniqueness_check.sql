-- Extra rows, null-key rows and the most repeated keys per raw table.
WITH k_app_users AS (SELECT COALESCE(CAST(source_file AS VARCHAR), '') || '|' || COALESCE(CAST(source_row AS VARCHAR), '') AS txt, (source_file IS NULL OR source_row IS NULL) AS anynull, count(*) AS n FROM app_users GROUP BY ALL),
k_app_activity AS (SELECT COALESCE(CAST(source_file AS VARCHAR), '') || '|' || COALESCE(CAST(source_row AS VARCHAR), '') AS txt, (source_file IS NULL OR source_row IS NULL) AS anynull, count(*) AS n FROM app_activity GROUP BY ALL),
k_app_payments AS (SELECT COALESCE(CAST(source_file AS VARCHAR), '') || '|' || COALESCE(CAST(source_row AS VARCHAR), '') AS txt, (source_file IS NULL OR source_row IS NULL) AS anynull, count(*) AS n FROM app_payments GROUP BY ALL),
k_point_moves AS (SELECT COALESCE(CAST(source_file AS VARCHAR), '') || '|' || COALESCE(CAST(source_row AS VARCHAR), '') AS txt, (source_file IS NULL OR source_row IS NULL) AS anynull, count(*) AS n FROM point_moves GROUP BY ALL),
k_bonus_redeems AS (SELECT COALESCE(CAST(source_file AS VARCHAR), '') || '|' || COALESCE(CAST(source_row AS VARCHAR), '') AS txt, (source_file IS NULL OR source_row IS NULL) AS anynull, count(*) AS n FROM bonus_redeems GROUP BY ALL),
k_ip_lookups AS (SELECT COALESCE(CAST(ip AS VARCHAR), '') AS txt, (ip IS NULL) AS anynull, count(*) AS n FROM ip_lookups GROUP BY ALL),
k_ads_keyword_daily AS (SELECT COALESCE(CAST(date AS VARCHAR), '') || '|' || COALESCE(CAST(campaign_id AS VARCHAR), '') || '|' || COALESCE(CAST(ad_group_id AS VARCHAR), '') || '|' || COALESCE(CAST(keyword_id AS VARCHAR), '') || '|' || COALESCE(CAST(device AS VARCHAR), '') AS txt, (date IS NULL OR campaign_id IS NULL OR ad_group_id IS NULL OR keyword_id IS NULL OR device IS NULL) AS anynull, count(*) AS n FROM ads_keyword_daily GROUP BY ALL),
k_social_ad_insights AS (SELECT COALESCE(CAST(date AS VARCHAR), '') || '|' || COALESCE(CAST(ad_account_id AS VARCHAR), '') || '|' || COALESCE(CAST(ad_id AS VARCHAR), '') AS txt, (date IS NULL OR ad_account_id IS NULL OR ad_id IS NULL) AS anynull, count(*) AS n FROM social_ad_insights GROUP BY ALL),
k_search_performance AS (SELECT COALESCE(CAST(dataset AS VARCHAR), '') || '|' || COALESCE(CAST(date AS VARCHAR), '') || '|' || COALESCE(CAST(query AS VARCHAR), '') || '|' || COALESCE(CAST(page AS VARCHAR), '') || '|' || COALESCE(CAST(country AS VARCHAR), '') || '|' || COALESCE(CAST(device AS VARCHAR), '') AS txt, (dataset IS NULL OR date IS NULL OR query IS NULL OR page IS NULL OR country IS NULL OR device IS NULL) AS anynull, count(*) AS n FROM search_performance GROUP BY ALL),
k_web_traffic AS (SELECT COALESCE(CAST(date AS VARCHAR), '') || '|' || COALESCE(CAST(session_source AS VARCHAR), '') || '|' || COALESCE(CAST(session_medium AS VARCHAR), '') || '|' || COALESCE(CAST(session_campaign_name AS VARCHAR), '') || '|' || COALESCE(CAST(landing_page AS VARCHAR), '') || '|' || COALESCE(CAST(device_category AS VARCHAR), '') || '|' || COALESCE(CAST(country AS VARCHAR), '') AS txt, (date IS NULL OR session_source IS NULL OR session_medium IS NULL OR session_campaign_name IS NULL OR landing_page IS NULL OR device_category IS NULL OR country IS NULL) AS anynull, count(*) AS n FROM web_traffic GROUP BY ALL),
k_install_reports AS (SELECT COALESCE(CAST(date AS VARCHAR), '') || '|' || COALESCE(CAST(country AS VARCHAR), '') || '|' || COALESCE(CAST(platform AS VARCHAR), '') || '|' || COALESCE(CAST(app_id AS VARCHAR), '') || '|' || COALESCE(CAST(media_source AS VARCHAR), '') || '|' || COALESCE(CAST(campaign AS VARCHAR), '') AS txt, (date IS NULL OR country IS NULL OR platform IS NULL OR app_id IS NULL OR media_source IS NULL OR campaign IS NULL) AS anynull, count(*) AS n FROM install_reports GROUP BY ALL),
k_posts AS (SELECT COALESCE(CAST(tweet_id AS VARCHAR), '') || '|' || COALESCE(CAST(fetched_at AS VARCHAR), '') AS txt, (tweet_id IS NULL OR fetched_at IS NULL) AS anynull, count(*) AS n FROM posts GROUP BY ALL)
SELECT 'app_users' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_app_users WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_app_users
UNION ALL
SELECT 'app_activity' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_app_activity WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_app_activity
UNION ALL
SELECT 'app_payments' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_app_payments WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_app_payments
UNION ALL
SELECT 'point_moves' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_point_moves WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_point_moves
UNION ALL
SELECT 'bonus_redeems' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_bonus_redeems WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_bonus_redeems
UNION ALL
SELECT 'ip_lookups' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_ip_lookups WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_ip_lookups
UNION ALL
SELECT 'ads_keyword_daily' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_ads_keyword_daily WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_ads_keyword_daily
UNION ALL
SELECT 'social_ad_insights' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_social_ad_insights WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_social_ad_insights
UNION ALL
SELECT 'search_performance' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_search_performance WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_search_performance
UNION ALL
SELECT 'web_traffic' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_web_traffic WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_web_traffic
UNION ALL
SELECT 'install_reports' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_install_reports WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_install_reports
UNION ALL
SELECT 'posts' AS table_name, SUM(n) AS rows, count(*) AS distinct_keys, SUM(n) - count(*) AS extra_rows,
       COALESCE(SUM(n) FILTER (WHERE anynull), 0) AS null_key_rows,
       CASE WHEN SUM(n) = count(*) THEN 'pass' ELSE 'fail' END AS status,
       COALESCE((SELECT list(txt ORDER BY n DESC, txt) FROM (SELECT * FROM (SELECT txt, n FROM k_posts WHERE n > 1 ORDER BY n DESC, txt LIMIT 5))), []) AS samples
FROM k_posts
