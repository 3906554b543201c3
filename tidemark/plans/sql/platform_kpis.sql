-- uses: dim_user, activity, topups, ledger
WITH u AS (SELECT count(*) AS new_users, count(*) FILTER (WHERE mobile_verified) AS verified_users FROM dim_user
           WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     a AS (SELECT count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE activity_type = 'LAUNCH_SERVER') AS launches
           FROM activity WHERE CAST(event_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     t AS (SELECT count(*) AS topups, CAST(COALESCE(SUM(cash_amount_sgd), 0) AS DECIMAL(22,2)) AS topup_sgd,
                  count(DISTINCT user_id) AS payers
           FROM topups WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     l AS (SELECT COALESCE(SUM(points_delta) FILTER (WHERE points_delta > 0), 0) AS points_earned,
                  COALESCE(-SUM(points_delta) FILTER (WHERE points_delta < 0), 0) AS points_spent
           FROM ledger WHERE CAST(ledger_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT new_users, verified_users, CASE WHEN new_users > 0 THEN 100.0 * verified_users / new_users ELSE 0 END AS verification_rate,
       active_users, launches, topups, topup_sgd, payers,
       CASE WHEN topups > 0 THEN CAST(topup_sgd AS DOUBLE) / topups ELSE 0 END AS avg_topup_sgd,
       points_earned, points_spent,
       CASE WHEN points_earned > 0 THEN 100.0 * points_spent / points_earned ELSE 0 END AS points_velocity,
       new_users / 366.0 AS avg_daily_signups
FROM u, a, t, l
