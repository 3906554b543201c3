SELECT tweet_id, username,
       CASE WHEN in_reply_to_user_id IS NOT NULL THEN 'reply'
            WHEN len(list_filter(COALESCE(referenced_tweets, []), lambda r: r.type = 'quoted')) > 0 THEN 'quote'
            ELSE 'original' END AS tweet_type,
       CAST(TRY_STRPTIME(TRIM(created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) AS created_date,
       impressions, likes, retweets, replies, quotes, bookmarks, lang
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC NULLS LAST, likes DESC NULLS LAST) AS rn
      FROM posts) WHERE rn = 1
