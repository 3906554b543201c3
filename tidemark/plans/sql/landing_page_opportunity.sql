-- uses: web_landed
WITH g AS (SELECT landing_page, COALESCE(SUM(sessions), 0) AS sessions, 1 - avg(bounce_rate) AS engagement_rate
           FROM web_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND landing_page IS NOT NULL GROUP BY 1),
     top AS (SELECT * FROM g ORDER BY sessions DESC, landing_page LIMIT 25),
     s AS (SELECT top.*, sessions * ((SELECT avg(engagement_rate) FROM top) - engagement_rate) AS opportunity_score FROM top)
SELECT CAST(rk AS INTEGER) AS rank, landing_page, sessions, engagement_rate, opportunity_score
FROM (SELECT *, row_number() OVER (ORDER BY opportunity_score DESC, landing_page) AS rk FROM s WHERE opportunity_score > 0)
WHERE rk <= 10
