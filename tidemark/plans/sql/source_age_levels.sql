-- uses: business_dates
WITH t AS (SELECT table_name, max(d) AS newest_date FROM business_dates
           WHERE table_name IN ('web_traffic', 'search_performance', 'ads_keyword_daily', 'social_ad_insights') GROUP BY 1)
SELECT CASE table_name WHEN 'web_traffic' THEN 'Web analytics' WHEN 'search_performance' THEN 'Search console'
                       WHEN 'ads_keyword_daily' THEN 'Search ads' ELSE 'Social ads' END AS source,
       table_name, newest_date, CAST(DATE '2025-01-02' - newest_date AS INTEGER) AS age_days,
       CASE WHEN newest_date IS NULL THEN 'no_data' WHEN DATE '2025-01-02' - newest_date <= 2 THEN 'ok'
            WHEN DATE '2025-01-02' - newest_date <= 5 THEN 'warning' ELSE 'error' END AS level
FROM t
