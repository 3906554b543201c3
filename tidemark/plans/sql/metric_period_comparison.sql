-- uses: exec_daily
WITH c AS (SELECT channel, SUM(spend) AS spend, SUM(conversions) AS conversions, SUM(revenue) AS revenue
           FROM exec_daily WHERE date_day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1),
     p AS (SELECT channel, SUM(spend) AS spend, SUM(conversions) AS conversions, SUM(revenue) AS revenue
           FROM exec_daily WHERE date_day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY 1),
     j AS (SELECT COALESCE(c.channel, p.channel) AS channel,
                  COALESCE(c.spend, 0) AS sc, COALESCE(p.spend, 0) AS sp,
                  COALESCE(c.conversions, 0) AS cc, COALESCE(p.conversions, 0) AS cp,
                  COALESCE(c.revenue, 0) AS rc, COALESCE(p.revenue, 0) AS rp
           FROM c FULL OUTER JOIN p ON c.channel IS NOT DISTINCT FROM p.channel),
     m AS (SELECT *, CASE WHEN cc <> 0 THEN sc / cc ELSE 0 END AS ac, CASE WHEN cp <> 0 THEN sp / cp ELSE 0 END AS ap FROM j)
SELECT channel,
       sc AS spend_current, sp AS spend_previous, CASE WHEN sp <> 0 THEN 100.0 * (sc - sp) / sp END AS spend_delta_pct,
       cc AS conversions_current, cp AS conversions_previous, CASE WHEN cp <> 0 THEN 100.0 * (cc - cp) / cp END AS conversions_delta_pct,
       rc AS revenue_current, rp AS revenue_previous, CASE WHEN rp <> 0 THEN 100.0 * (rc - rp) / rp END AS revenue_delta_pct,
       ac AS cpa_current, ap AS cpa_previous, CASE WHEN ap <> 0 THEN 100.0 * (ac - ap) / ap END AS cpa_delta_pct
FROM m
