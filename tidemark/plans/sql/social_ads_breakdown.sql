-- uses: social_landed
WITH g AS (SELECT campaign_id AS value, SUM(impressions) AS impressions, SUM(reach) AS reach, SUM(clicks) AS clicks,
                  SUM(spend) AS spend, SUM(app_installs) AS app_installs, SUM(purchase_value) AS purchase_value
           FROM social_landed WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT *, CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks <> 0 THEN spend / clicks ELSE 0 END AS cpc,
       CASE WHEN impressions <> 0 THEN 1000.0 * spend / impressions ELSE 0 END AS cpm,
       CASE WHEN reach <> 0 THEN impressions / reach ELSE 0 END AS frequency,
       CASE WHEN app_installs <> 0 THEN spend / app_installs ELSE 0 END AS cpi,
       CASE WHEN spend <> 0 THEN purchase_value / spend ELSE 0 END AS roas
FROM g
