-- uses: kpi_periods
WITH k AS (SELECT 'paid_spend' AS kpi, COALESCE(spend_c, 0) AS c, COALESCE(spend_p, 0) AS p FROM kpi_periods
           UNION ALL SELECT 'paid_conversions', COALESCE(conv_c, 0), COALESCE(conv_p, 0) FROM kpi_periods
           UNION ALL SELECT 'paid_clicks', COALESCE(clicks_c, 0), COALESCE(clicks_p, 0) FROM kpi_periods
           UNION ALL SELECT 'revenue', COALESCE(rev_c, 0), COALESCE(rev_p, 0) FROM kpi_periods
           UNION ALL SELECT 'paid_cpa', CASE WHEN conv_c <> 0 THEN spend_c / conv_c ELSE 0 END,
                                        CASE WHEN conv_p <> 0 THEN spend_p / conv_p ELSE 0 END FROM kpi_periods
           UNION ALL SELECT 'paid_roas', CASE WHEN spend_c <> 0 THEN rev_c / spend_c ELSE 0 END,
                                         CASE WHEN spend_p <> 0 THEN rev_p / spend_p ELSE 0 END FROM kpi_periods
           UNION ALL SELECT 'organic_clicks', COALESCE(org_c, 0), COALESCE(org_p, 0) FROM kpi_periods
           UNION ALL SELECT 'sessions', COALESCE(ses_c, 0), COALESCE(ses_p, 0) FROM kpi_periods)
SELECT kpi, CAST(c AS DOUBLE) AS current, CAST(p AS DOUBLE) AS previous,
       CASE WHEN p <> 0 THEN 100.0 * (c - p) / p END AS delta_pct FROM k
