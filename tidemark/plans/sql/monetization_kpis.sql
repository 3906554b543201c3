-- uses: dim_user, topups, account_state
WITH u AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE s.total_launch_count > 0) AS vps_adopters
           FROM dim_user d LEFT JOIN account_state s USING (user_id)
           WHERE CAST(d.registration_ts AS DATE) <= DATE '2024-12-31'),
     t AS (SELECT count(DISTINCT user_id) AS payers, CAST(COALESCE(SUM(cash_amount_sgd), 0) AS DECIMAL(22,2)) AS revenue_sgd
           FROM topups WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT total_users, payers, revenue_sgd,
       CASE WHEN total_users > 0 THEN CAST(revenue_sgd AS DOUBLE) / total_users ELSE 0 END AS arpu,
       CASE WHEN payers > 0 THEN CAST(revenue_sgd AS DOUBLE) / payers ELSE 0 END AS arppu,
       CASE WHEN total_users > 0 THEN 100.0 * payers / total_users ELSE 0 END AS payer_conversion_pct,
       vps_adopters,
       CASE WHEN total_users > 0 THEN 100.0 * vps_adopters / total_users ELSE 0 END AS adoption_pct,
       CAST(revenue_sgd AS DOUBLE) / 366 AS revenue_per_day
FROM u, t
