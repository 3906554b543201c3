-- uses: business_dates
WITH t AS (SELECT table_name, max(d) AS newest_date FROM business_dates GROUP BY 1),
     l AS (SELECT * FROM (VALUES ('app_users', 1), ('app_activity', 1), ('app_payments', 1), ('point_moves', 1), ('bonus_redeems', 1),
                                 ('ip_lookups', 1), ('ads_keyword_daily', 2), ('social_ad_insights', 2), ('search_performance', 4),
                                 ('web_traffic', 2), ('install_reports', 2), ('posts', 3)) v(table_name, limit_days))
SELECT table_name, newest_date, CAST(DATE '2025-01-02' - newest_date AS INTEGER) AS age_days, limit_days,
       CASE WHEN newest_date IS NULL THEN 'no_data' WHEN DATE '2025-01-02' - newest_date <= limit_days THEN 'pass'
            WHEN DATE '2025-01-02' - newest_date <= 1.5 * limit_days THEN 'warn' ELSE 'fail' END AS status
FROM t JOIN l USING (table_name)
