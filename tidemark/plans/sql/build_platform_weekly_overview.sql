-- uses: platform_daily
SELECT CAST(date_trunc('week', activity_date) AS DATE) AS week_start_date,
       SUM(new_signups) AS new_signups, SUM(mobile_verified_new) AS mobile_verified_new,
       SUM(active_users) AS active_users, SUM(new_vps_created) AS new_vps_created,
       SUM(vps_terminated) AS vps_terminated, SUM(net_vps_change) AS net_vps_change,
       SUM(topups_count) AS topups_count, CAST(SUM(topups_sum_sgd) AS DECIMAL(22,2)) AS topups_sum_sgd,
       SUM(payer_count) AS payer_count, SUM(points_earned_paid) AS points_earned_paid,
       SUM(points_earned_free) AS points_earned_free, SUM(points_spent) AS points_spent,
       SUM(net_points_delta) AS net_points_delta
FROM platform_daily GROUP BY 1
