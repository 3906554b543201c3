-- uses: cohort_users
WITH top AS (SELECT country, count(*) AS users FROM cohort_users GROUP BY 1 ORDER BY users DESC, country LIMIT 8),
     b AS (SELECT unnest(range(0, 85, 7)) AS day_bucket)
SELECT t.country, CAST(b.day_bucket AS INTEGER) AS day_bucket, ANY_VALUE(t.users) AS users,
       count(c.user_id) FILTER (WHERE c.days_to_paid <= b.day_bucket) AS converted,
       round(100.0 * count(c.user_id) FILTER (WHERE c.days_to_paid <= b.day_bucket) / ANY_VALUE(t.users), 1) AS pct
FROM top t CROSS JOIN b JOIN cohort_users c ON c.country = t.country
GROUP BY 1, 2
