-- uses: platform_daily
WITH w AS (SELECT CAST(date_trunc('week', activity_date) AS DATE) AS wk, SUM(new_signups) AS new_signups,
                  SUM(active_users) AS active_users, SUM(new_vps_created) AS new_vps_created, SUM(topups_count) AS topups_count,
                  SUM(topups_sum_sgd) AS topups_sum_sgd, SUM(payer_count) AS payer_count, SUM(net_points_delta) AS net_points_delta
           FROM platform_daily GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY wk DESC) AS rk FROM w),
     u AS (UNPIVOT (SELECT rk, CAST(new_signups AS DOUBLE) AS new_signups, CAST(active_users AS DOUBLE) AS active_users,
                           CAST(new_vps_created AS DOUBLE) AS new_vps_created, CAST(topups_count AS DOUBLE) AS topups_count,
                           CAST(topups_sum_sgd AS DOUBLE) AS topups_sum_sgd, CAST(payer_count AS DOUBLE) AS payer_count,
                           CAST(net_points_delta AS DOUBLE) AS net_points_delta FROM r WHERE rk <= 2)
           ON COLUMNS(* EXCLUDE rk) INTO NAME measure VALUE v)
SELECT measure, MAX(v) FILTER (WHERE rk = 1) AS this_week, MAX(v) FILTER (WHERE rk = 2) AS last_week,
       CASE WHEN MAX(v) FILTER (WHERE rk = 2) <> 0
            THEN 100.0 * (MAX(v) FILTER (WHERE rk = 1) - MAX(v) FILTER (WHERE rk = 2)) / MAX(v) FILTER (WHERE rk = 2) END AS change_pct
FROM u GROUP BY measure
