-- uses: cohort_users
WITH b AS (SELECT unnest(range(0, 85, 7)) AS day_bucket),
     s AS (SELECT unnest(['verify', 'vps', 'paid']) AS stage),
     m AS (SELECT quantile_cont(md, 0.5) AS mm FROM (SELECT quantile_cont(days_to_vps, 0.5) AS md FROM cohort_users GROUP BY cohort_week)),
     n AS (SELECT count(*) AS total FROM cohort_users),
     g AS (SELECT stage, day_bucket,
                  count(*) FILTER (WHERE CASE stage WHEN 'verify' THEN days_to_verify WHEN 'vps' THEN days_to_vps ELSE days_to_paid END <= day_bucket) AS converted
           FROM cohort_users, s, b GROUP BY 1, 2)
SELECT stage, CAST(day_bucket AS INTEGER) AS day_bucket, converted, round(100.0 * converted / total, 1) AS pct, mm AS median_of_medians
FROM g, n, m
