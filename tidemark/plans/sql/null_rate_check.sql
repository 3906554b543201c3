-- Null rate of every column of every raw table (blank text counts as null).
WITH r AS (
SELECT 'app_users' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL OR TRIM(user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'created_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_date IS NULL OR TRIM(created_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'registration_ip' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE registration_ip IS NULL OR TRIM(registration_ip) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_file IS NULL OR TRIM(source_file) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'source_row' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_row IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM app_users
UNION ALL SELECT 'app_activity' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL OR TRIM(user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_activity' AS table_name, 'created_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_date IS NULL OR TRIM(created_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_activity' AS table_name, 'type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE type IS NULL OR TRIM(type) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_activity' AS table_name, 'title' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE title IS NULL OR TRIM(title) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_activity' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_file IS NULL OR TRIM(source_file) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_activity' AS table_name, 'source_row' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_row IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM app_activity
UNION ALL SELECT 'app_payments' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL OR TRIM(user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'created_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_date IS NULL OR TRIM(created_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'purpose' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE purpose IS NULL OR TRIM(purpose) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'amount' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE amount IS NULL OR TRIM(amount) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'points' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE points IS NULL OR TRIM(points) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_file IS NULL OR TRIM(source_file) = '') / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'app_payments' AS table_name, 'source_row' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_row IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM app_payments
UNION ALL SELECT 'point_moves' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL OR TRIM(user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'point_moves' AS table_name, 'created_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_date IS NULL OR TRIM(created_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'point_moves' AS table_name, 'type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE type IS NULL OR TRIM(type) = '') / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'point_moves' AS table_name, 'point_amount' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE point_amount IS NULL OR TRIM(point_amount) = '') / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'point_moves' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_file IS NULL OR TRIM(source_file) = '') / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'point_moves' AS table_name, 'source_row' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_row IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM point_moves
UNION ALL SELECT 'bonus_redeems' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL OR TRIM(user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'file_kind' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE file_kind IS NULL OR TRIM(file_kind) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'created_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_date IS NULL OR TRIM(created_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'activated_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE activated_date IS NULL OR TRIM(activated_date) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'promo_type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE promo_type IS NULL OR TRIM(promo_type) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'point' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE point IS NULL OR TRIM(point) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_file IS NULL OR TRIM(source_file) = '') / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'bonus_redeems' AS table_name, 'source_row' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE source_row IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM bonus_redeems
UNION ALL SELECT 'ip_lookups' AS table_name, 'ip' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ip IS NULL OR TRIM(ip) = '') / count(*) ELSE 0.0 END AS null_rate FROM ip_lookups
UNION ALL SELECT 'ip_lookups' AS table_name, 'country_code' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE country_code IS NULL OR TRIM(country_code) = '') / count(*) ELSE 0.0 END AS null_rate FROM ip_lookups
UNION ALL SELECT 'ip_lookups' AS table_name, 'country_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE country_name IS NULL OR TRIM(country_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM ip_lookups
UNION ALL SELECT 'ip_lookups' AS table_name, 'status' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status IS NULL OR TRIM(status) = '') / count(*) ELSE 0.0 END AS null_rate FROM ip_lookups
UNION ALL SELECT 'ip_lookups' AS table_name, 'looked_up_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE looked_up_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ip_lookups
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date IS NULL OR TRIM(date) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'campaign_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_id IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'campaign_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_name IS NULL OR TRIM(campaign_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'campaign_status' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_status IS NULL OR TRIM(campaign_status) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'campaign_type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_type IS NULL OR TRIM(campaign_type) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'ad_group_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_group_id IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'ad_group_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_group_name IS NULL OR TRIM(ad_group_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'keyword_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE keyword_id IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'keyword_text' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE keyword_text IS NULL OR TRIM(keyword_text) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'keyword_match_type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE keyword_match_type IS NULL OR TRIM(keyword_match_type) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'device' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE device IS NULL OR TRIM(device) = '') / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'impressions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE impressions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'clicks' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE clicks IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'cost_micros' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE cost_micros IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'conversions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE conversions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'conversions_value' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE conversions_value IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'ads_keyword_daily' AS table_name, 'extracted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE extracted_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM ads_keyword_daily
UNION ALL SELECT 'social_ad_insights' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'ad_account_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_account_id IS NULL OR TRIM(ad_account_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'campaign_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_id IS NULL OR TRIM(campaign_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'campaign_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign_name IS NULL OR TRIM(campaign_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'adset_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE adset_id IS NULL OR TRIM(adset_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'adset_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE adset_name IS NULL OR TRIM(adset_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'ad_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_id IS NULL OR TRIM(ad_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'ad_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_name IS NULL OR TRIM(ad_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'impressions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE impressions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'reach' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE reach IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'clicks' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE clicks IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'spend' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE spend IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'actions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'action_values' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE action_values IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'social_ad_insights' AS table_name, 'extracted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE extracted_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM social_ad_insights
UNION ALL SELECT 'search_performance' AS table_name, 'dataset' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dataset IS NULL OR TRIM(dataset) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date IS NULL OR TRIM(date) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'query' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE query IS NULL OR TRIM(query) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'page' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE page IS NULL OR TRIM(page) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'country' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE country IS NULL OR TRIM(country) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'device' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE device IS NULL OR TRIM(device) = '') / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'clicks' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE clicks IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'impressions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE impressions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'ctr' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ctr IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'position' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE position IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'search_performance' AS table_name, 'extracted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE extracted_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM search_performance
UNION ALL SELECT 'web_traffic' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date IS NULL OR TRIM(date) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'session_source' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE session_source IS NULL OR TRIM(session_source) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'session_medium' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE session_medium IS NULL OR TRIM(session_medium) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'session_campaign_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE session_campaign_name IS NULL OR TRIM(session_campaign_name) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'landing_page' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE landing_page IS NULL OR TRIM(landing_page) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'device_category' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE device_category IS NULL OR TRIM(device_category) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'country' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE country IS NULL OR TRIM(country) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'sessions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sessions IS NULL OR TRIM(sessions) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'total_users' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE total_users IS NULL OR TRIM(total_users) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'new_users' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE new_users IS NULL OR TRIM(new_users) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'bounce_rate' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE bounce_rate IS NULL OR TRIM(bounce_rate) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'screen_page_views' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE screen_page_views IS NULL OR TRIM(screen_page_views) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'average_session_duration' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE average_session_duration IS NULL OR TRIM(average_session_duration) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'event_count' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE event_count IS NULL OR TRIM(event_count) = '') / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'web_traffic' AS table_name, 'extracted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE extracted_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM web_traffic
UNION ALL SELECT 'install_reports' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'country' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE country IS NULL OR TRIM(country) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'platform' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE platform IS NULL OR TRIM(platform) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'app_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE app_id IS NULL OR TRIM(app_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'agency' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE agency IS NULL OR TRIM(agency) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'media_source' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE media_source IS NULL OR TRIM(media_source) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'campaign' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE campaign IS NULL OR TRIM(campaign) = '') / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'impressions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE impressions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'clicks' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE clicks IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'installs' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE installs IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'sessions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sessions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'loyal_users' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE loyal_users IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'total_revenue' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE total_revenue IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'total_cost' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE total_cost IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'user_sign_up_unique_users' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_sign_up_unique_users IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'af_purchase_event_counter' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE af_purchase_event_counter IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'install_reports' AS table_name, 'extracted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE extracted_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM install_reports
UNION ALL SELECT 'posts' AS table_name, 'tweet_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tweet_id IS NULL OR TRIM(tweet_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'author_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE author_id IS NULL OR TRIM(author_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'username' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE username IS NULL OR TRIM(username) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'text' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE text IS NULL OR TRIM(text) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'created_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE created_at IS NULL OR TRIM(created_at) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'in_reply_to_user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE in_reply_to_user_id IS NULL OR TRIM(in_reply_to_user_id) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'referenced_tweets' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE referenced_tweets IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'impressions' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE impressions IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'likes' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE likes IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'retweets' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE retweets IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'replies' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE replies IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'quotes' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE quotes IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'bookmarks' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE bookmarks IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'lang' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE lang IS NULL OR TRIM(lang) = '') / count(*) ELSE 0.0 END AS null_rate FROM posts
UNION ALL SELECT 'posts' AS table_name, 'fetched_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fetched_at IS NULL) / count(*) ELSE 0.0 END AS null_rate FROM posts),
s AS (SELECT *, CASE WHEN null_rate <= 0.01 THEN 'pass' WHEN null_rate <= 0.02 THEN 'warn' ELSE 'fail' END AS status FROM r)
SELECT *, CASE WHEN bool_or(status = 'fail') OVER () THEN 'fail' WHEN bool_or(status = 'warn') OVER () THEN 'warn' ELSE 'pass' END AS overall
FROM s
