-- uses: ads_landed
WITH g AS (SELECT date_day, SUM(impressions) AS impressions, SUM(clicks) AS clicks, SUM(spend) AS cost,
                  SUM(conversions) AS conversions, SUM(conversions_value) AS value
           FROM ads_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ROLLUP (date_day))
SELECT date_day, impressions, clicks, cost, conversions, value,
       CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks <> 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN impressions <> 0 THEN 1000.0 * cost / impressions ELSE 0 END AS cpm,
       CASE WHEN conversions <> 0 THEN cost / conversions ELSE 0 END AS cpa,
       CASE WHEN cost <> 0 THEN value / cost ELSE 0 END AS roas
FROM g
