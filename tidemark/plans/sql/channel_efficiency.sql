-- uses: exec_daily
SELECT channel,
       CASE channel WHEN 'google_ads' THEN 'Google Ads' WHEN 'meta_ads' THEN 'Meta Ads' WHEN 'organic_search' THEN 'Organic Search'
                    WHEN 'appsflyer_organic' THEN 'App Organic' WHEN 'appsflyer_paid' THEN 'App Paid'
                    WHEN 'app_revenue' THEN 'App Revenue' END AS channel_label,
       SUM(spend) AS spend, SUM(installs) AS installs, SUM(signups) AS signups, SUM(clicks) AS clicks,
       SUM(impressions) AS impressions,
       CASE WHEN SUM(installs) <> 0 THEN SUM(spend) / SUM(installs) ELSE 0 END AS cpi,
       CASE WHEN SUM(signups) <> 0 THEN SUM(spend) / SUM(signups) ELSE 0 END AS cps,
       CASE WHEN SUM(impressions) <> 0 THEN 100.0 * SUM(clicks) / SUM(impressions) ELSE 0 END AS ctr
FROM exec_daily WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY channel
