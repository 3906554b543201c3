-- uses: cohort_users, topups
WITH sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort_users GROUP BY 1),
     e AS (SELECT c.cohort_month, CAST((year(t.payment_ts) * 12 + month(t.payment_ts))
                                       - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS period, t.user_id
           FROM topups t JOIN cohort_users c USING (user_id))
SELECT e.cohort_month AS cohort_start, period, ANY_VALUE(cohort_size) AS cohort_size, count(DISTINCT user_id) AS retained,
       round(100.0 * count(DISTINCT user_id) / ANY_VALUE(cohort_size), 1) AS retention_pct
FROM e JOIN sizes USING (cohort_month) WHERE period BETWEEN 0 AND 12 GROUP BY 1, 2
