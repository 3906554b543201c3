-- uses: exec_daily, web_landed
WITH p AS (SELECT date_day, SUM(spend) AS paid_spend, SUM(conversions) AS paid_conversions FROM exec_daily WHERE channel_type = 'paid' GROUP BY 1),
     o AS (SELECT date_day, SUM(clicks) AS organic_clicks FROM exec_daily WHERE channel = 'organic_search' GROUP BY 1),
     w AS (SELECT date_day, SUM(sessions) AS sessions FROM web_landed WHERE date_day IS NOT NULL GROUP BY 1),
     d AS (SELECT date_day FROM p UNION SELECT date_day FROM o UNION SELECT date_day FROM w)
SELECT d.date_day, COALESCE(paid_spend, 0) AS paid_spend, COALESCE(paid_conversions, 0) AS paid_conversions,
       COALESCE(sessions, 0) AS sessions, COALESCE(organic_clicks, 0) AS organic_clicks
FROM d LEFT JOIN p USING (date_day) LEFT JOIN o USING (date_day) LEFT JOIN w USING (date_day)
