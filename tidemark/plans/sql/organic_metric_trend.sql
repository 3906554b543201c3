-- uses: search_landed
SELECT date_day, COALESCE(SUM(clicks), 0) AS organic_clicks, avg(position) AS avg_position
FROM search_landed WHERE dataset = 'daily_totals' AND date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1
