-- uses: ads_landed
WITH g AS (SELECT keyword_text AS value, SUM(impressions) AS impressions, SUM(clicks) AS clicks, SUM(spend) AS cost,
                  SUM(conversions) AS conversions, SUM(conversions_value) AS conv_value
           FROM ads_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY cost DESC, value ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, value, impressions, clicks, cost, conversions,
       CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks <> 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN conversions <> 0 THEN cost / conversions ELSE 0 END AS cpa,
       CASE WHEN cost <> 0 THEN conv_value / cost ELSE 0 END AS roas
FROM r WHERE rank <= 20
