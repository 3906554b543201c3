-- uses: installs_landed
SELECT date, platform, SUM(COALESCE(installs, 0)) AS installs, SUM(COALESCE(user_sign_up_unique_users, 0)) AS signups,
       SUM(af_purchase_event_counter) AS purchase_events, SUM(COALESCE(total_revenue, 0)) AS revenue
FROM installs_landed WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
