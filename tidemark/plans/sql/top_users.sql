-- uses: dim_user, account_state
WITH j AS (SELECT s.user_id, d.registration_country_name, s.current_points_balance, s.current_vps_live
           FROM account_state s JOIN dim_user d USING (user_id))
SELECT 'by_balance' AS list, CAST(rk AS INTEGER) AS rank, user_id, registration_country_name, current_points_balance, current_vps_live
FROM (SELECT *, row_number() OVER (ORDER BY current_points_balance DESC, user_id) AS rk FROM j) WHERE rk <= 20
UNION ALL
SELECT 'by_vps', CAST(rk AS INTEGER), user_id, registration_country_name, current_points_balance, current_vps_live
FROM (SELECT *, row_number() OVER (ORDER BY current_vps_live DESC, user_id) AS rk FROM j WHERE current_vps_live > 0) WHERE rk <= 20
