-- uses: exec_daily
SELECT channel, SUM(spend) AS spend, SUM(clicks) AS clicks, SUM(conversions) AS conversions, SUM(revenue) AS revenue,
       CASE WHEN SUM(conversions) <> 0 THEN SUM(spend) / SUM(conversions) ELSE 0 END AS cpa,
       CASE WHEN SUM(spend) <> 0 THEN SUM(revenue) / SUM(spend) ELSE 0 END AS roas,
       CASE WHEN SUM(impressions) <> 0 THEN 100.0 * SUM(clicks) / SUM(impressions) ELSE 0 END AS ctr
FROM exec_daily WHERE date_day BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
GROUP BY channel
