-- uses: kpi_periods, exec_daily
WITH k AS (SELECT 1 AS o, 'paid_spend' AS kpi, COALESCE(spend_c, 0) AS c, COALESCE(spend_p, 0) AS p FROM kpi_periods
           UNION ALL SELECT 2, 'paid_conversions', COALESCE(conv_c, 0), COALESCE(conv_p, 0) FROM kpi_periods
           UNION ALL SELECT 3, 'organic_clicks', COALESCE(org_c, 0), COALESCE(org_p, 0) FROM kpi_periods
           UNION ALL SELECT 4, 'paid_cpa', CASE WHEN conv_c <> 0 THEN spend_c / conv_c ELSE 0 END,
                                           CASE WHEN conv_p <> 0 THEN spend_p / conv_p ELSE 0 END FROM kpi_periods),
     moved AS (SELECT o, kpi, CASE WHEN c > p THEN 'up' ELSE 'down' END AS direction, 100.0 * (c - p) / p AS delta_pct,
                      CAST(NULL AS VARCHAR) AS channel FROM k WHERE p > 0 AND abs(100.0 * (c - p) / p) > 10),
     top AS (SELECT 5 AS o, 'top_channel' AS kpi, NULL AS direction, CAST(NULL AS DOUBLE) AS delta_pct, channel
             FROM (SELECT channel, SUM(conversions) AS conv FROM exec_daily
                   WHERE channel_type = 'paid' AND date_day BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
                   GROUP BY 1 ORDER BY conv DESC, channel LIMIT 1))
SELECT kpi, direction, delta_pct, channel FROM (SELECT * FROM moved UNION ALL SELECT * FROM top ORDER BY o LIMIT 4)
