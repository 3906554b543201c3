-- uses: search_landed
WITH r AS (SELECT * FROM search_landed WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     q AS (SELECT query AS value, SUM(clicks) AS clicks, SUM(impressions) AS impressions, avg(position) AS avg_position
           FROM r WHERE dataset = 'date_query' AND query IS NOT NULL GROUP BY 1),
     p AS (SELECT page AS value, SUM(clicks) AS clicks, SUM(impressions) AS impressions, avg(position) AS avg_position
           FROM r WHERE dataset = 'date_page' AND page IS NOT NULL GROUP BY 1)
SELECT 'total' AS kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS value, COALESCE(SUM(clicks), 0) AS clicks,
       COALESCE(SUM(impressions), 0) AS impressions, avg(ctr) AS ctr, avg(position) AS avg_position
FROM r WHERE dataset = 'daily_totals'
UNION ALL
SELECT 'query', CAST(rk AS INTEGER), value, clicks, impressions, CASE WHEN impressions <> 0 THEN clicks / impressions ELSE 0 END, avg_position
FROM (SELECT *, row_number() OVER (ORDER BY clicks DESC, value) AS rk FROM q) WHERE rk <= 20
UNION ALL
SELECT 'page', CAST(rk AS INTEGER), value, clicks, impressions, CASE WHEN impressions <> 0 THEN clicks / impressions ELSE 0 END, avg_position
FROM (SELECT *, row_number() OVER (ORDER BY clicks DESC, value) AS rk FROM p) WHERE rk <= 20
