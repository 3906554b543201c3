-- uses: cohort_users, user_daily_activity
WITH sizes AS (SELECT country, count(*) AS users FROM cohort_users GROUP BY 1),
     e AS (SELECT c.country, CAST((year(a.activity_date) * 12 + month(a.activity_date))
                                  - (year(c.registration_ts) * 12 + month(c.registration_ts)) AS INTEGER) AS month_offset, a.user_id
           FROM user_daily_activity a JOIN cohort_users c USING (user_id))
SELECT country, month_offset, ANY_VALUE(users) AS users, count(DISTINCT user_id) AS active_users,
       round(100.0 * count(DISTINCT user_id) / ANY_VALUE(users), 1) AS pct
FROM e JOIN sizes USING (country) WHERE month_offset BETWEEN 0 AND 12 GROUP BY 1, 2
