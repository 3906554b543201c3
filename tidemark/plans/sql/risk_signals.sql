-- uses: kpi_periods
WITH k AS (SELECT CASE WHEN spend_p <> 0 THEN 100.0 * (spend_c - spend_p) / spend_p END AS sd,
                  CASE WHEN conv_p <> 0 THEN 100.0 * (conv_c - conv_p) / conv_p END AS cd,
                  CASE WHEN conv_c <> 0 THEN spend_c / conv_c ELSE 0 END AS cpa,
                  COALESCE(spend_c, 0) AS spend, COALESCE(conv_c, 0) AS conv FROM kpi_periods)
SELECT 'spend_outpacing' AS signal, sd - cd AS value FROM k WHERE sd IS NOT NULL AND cd IS NOT NULL AND sd - cd > 10
UNION ALL SELECT 'cpa_over_target', cpa FROM k WHERE cpa > 1.2 * 20.0
UNION ALL SELECT 'budget_pacing', spend FROM k WHERE spend > 0.9 * 10000.0
UNION ALL SELECT 'target_reached', conv FROM k WHERE conv >= 500
