-- uses: cohort_users, user_daily_activity
WITH sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort_users GROUP BY 1),
     e AS (SELECT c.cohort_week, CAST(floor((a.activity_date - c.cohort_week) / 7.0) AS INTEGER) AS period, a.user_id
           FROM user_daily_activity a JOIN cohort_users c USING (user_id))
SELECT e.cohort_week AS cohort_start, period, ANY_VALUE(cohort_size) AS cohort_size, count(DISTINCT user_id) AS retained,
       round(100.0 * count(DISTINCT user_id) / ANY_VALUE(cohort_size), 1) AS retention_pct
FROM e JOIN sizes USING (cohort_week) WHERE period BETWEEN 0 AND 12 GROUP BY 1, 2
