WITH k AS (SELECT date, campaign_id, ad_group_id, keyword_id, device, count(*) AS n FROM ads_keyword_daily GROUP BY ALL)
SELECT SUM(n) AS rows_before, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       SUM(n) - count(*) AS rows_removed, count(*) AS rows_after FROM k
