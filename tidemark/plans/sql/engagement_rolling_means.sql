-- uses: web_landed
WITH d AS (SELECT date_day, COALESCE(SUM(sessions), 0) AS sessions FROM web_landed WHERE date_day IS NOT NULL GROUP BY 1)
SELECT date_day, sessions,
       avg(sessions) OVER (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
       avg(sessions) OVER (ORDER BY date_day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_14
FROM d
