WITH l AS (SELECT tweet_id, COALESCE(likes, 0) AS m,
                  CASE WHEN in_reply_to_user_id IS NOT NULL THEN 'reply'
                       WHEN len(list_filter(COALESCE(referenced_tweets, []), lambda r: r.type = 'quoted')) > 0 THEN 'quote'
                       ELSE 'original' END AS tweet_type
           FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC NULLS LAST, likes DESC NULLS LAST) AS rn
                 FROM posts) WHERE rn = 1)
SELECT 'top' AS kind, CAST(rk AS INTEGER) AS rank, tweet_id AS value, CAST(1 AS BIGINT) AS posts, CAST(m AS BIGINT) AS metric_value
FROM (SELECT *, row_number() OVER (ORDER BY m DESC, tweet_id) AS rk FROM l) WHERE rk <= 10
UNION ALL
SELECT 'type', NULL, tweet_type, count(*), CAST(SUM(m) AS BIGINT) FROM l GROUP BY tweet_type
