-- uses: ads_landed
WITH c AS (SELECT campaign_id, MAX(campaign_name) AS campaign_name, SUM(spend) AS cost, SUM(clicks) AS clicks,
                  SUM(impressions) AS impressions, SUM(conversions) AS conversions, SUM(conversions_value) AS value
           FROM ads_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     r AS (SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions ELSE 0 END AS ctr,
                  CASE WHEN clicks <> 0 THEN conversions / clicks ELSE 0 END AS conv_rate,
                  CASE WHEN cost <> 0 THEN value / cost ELSE 0 END AS roas,
                  CASE WHEN conversions <> 0 THEN cost / conversions END AS cpa FROM c),
     m AS (SELECT CASE WHEN avg(roas) > 0 THEN avg(roas) ELSE 1 END AS ar,
                  CASE WHEN avg(conv_rate) > 0 THEN avg(conv_rate) ELSE 0.01 END AS acr,
                  CASE WHEN avg(ctr) > 0 THEN avg(ctr) ELSE 0.01 END AS actr,
                  avg(cpa) FILTER (WHERE cpa > 0) AS acpa FROM r),
     s AS (SELECT r.*, LEAST(round_even(
              CASE WHEN roas > 0 THEN 17.5 * LEAST(roas / ar, 2) ELSE 0 END
            + 15 * LEAST(conv_rate / acr, 2)
            + CASE WHEN ctr > 0 THEN 10 * LEAST(ctr / actr, 2) ELSE 0 END
            + CASE WHEN cpa > 0 AND acpa IS NOT NULL THEN 7.5 * LEAST(acpa / cpa, 2) ELSE 0 END, 0), 100) AS sc
           FROM r, m)
SELECT campaign_id, campaign_name, cost, ctr, conv_rate, roas, cpa, CAST(sc AS INTEGER) AS efficiency_score,
       CASE WHEN sc >= 80 THEN 'A' WHEN sc >= 65 THEN 'B' WHEN sc >= 50 THEN 'C' WHEN sc >= 35 THEN 'D' ELSE 'F' END AS grade
FROM s
