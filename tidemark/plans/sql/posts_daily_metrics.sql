WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC NULLS LAST, likes DESC NULLS LAST) AS rn
                          FROM posts) WHERE rn = 1),
     g AS (SELECT CAST(TRY_STRPTIME(TRIM(created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) AS created_date, username,
                  CAST(count(*) AS INTEGER) AS tweet_count, CAST(SUM(COALESCE(impressions, 0)) AS INTEGER) AS impressions,
                  CAST(SUM(likes) AS INTEGER) AS likes, CAST(SUM(retweets) AS INTEGER) AS retweets,
                  CAST(SUM(replies) AS INTEGER) AS replies, CAST(SUM(quotes) AS INTEGER) AS quotes,
                  CAST(SUM(bookmarks) AS INTEGER) AS bookmarks
           FROM l GROUP BY 1, 2)
SELECT *, likes + retweets + replies + quotes + bookmarks AS total_engagements,
       round(100.0 * (likes + retweets + replies + quotes + bookmarks) / CASE WHEN impressions = 0 THEN 1 ELSE impressions END, 2) AS engagement_rate
FROM g
