-- uses: search_landed
SELECT 'country' AS dimension, country AS value, SUM(clicks) AS clicks, SUM(impressions) AS impressions,
       CASE WHEN SUM(impressions) <> 0 THEN 100.0 * SUM(clicks) / SUM(impressions) ELSE 0 END AS ctr, avg(position) AS avg_position
FROM search_landed WHERE dataset = 'date_country' AND date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY country
UNION ALL
SELECT 'device', device, SUM(clicks), SUM(impressions),
       CASE WHEN SUM(impressions) <> 0 THEN 100.0 * SUM(clicks) / SUM(impressions) ELSE 0 END, avg(position)
FROM search_landed WHERE dataset = 'date_device' AND date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY device
