-- uses: cohort_users
WITH b AS (SELECT unnest(range(0, 91, 7)) AS day_bucket),
     s AS (SELECT unnest(['verify', 'vps', 'paid']) AS stage),
     u AS (SELECT cohort_week, days_to_verify, days_to_vps, days_to_paid, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
           FROM cohort_users),
     g AS (SELECT cohort_week AS cohort_start, stage, day_bucket, ANY_VALUE(cohort_size) AS cohort_size,
                  count(*) FILTER (WHERE CASE stage WHEN 'verify' THEN days_to_verify WHEN 'vps' THEN days_to_vps ELSE days_to_paid END <= day_bucket) AS converted
           FROM u, s, b GROUP BY 1, 2, 3)
SELECT cohort_start, stage, CAST(day_bucket AS INTEGER) AS day_bucket, cohort_size, converted,
       round(100.0 * converted / cohort_size, 1) AS pct
FROM g WHERE converted > 0
