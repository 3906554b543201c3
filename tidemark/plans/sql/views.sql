-- Shared relations for the reference queries. Timestamps: trimmed text in
-- 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'; integers: trimmed decimal text
-- truncated toward zero; amounts: 'SGD' removed, decimal(12,2).

-- view: ip_best
SELECT ip, country_code, country_name FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY looked_up_at DESC, country_code DESC NULLS LAST) AS rn
  FROM ip_lookups WHERE status = 'success') WHERE rn = 1

-- view: users_parsed
SELECT NULLIF(TRIM(user_id), '') AS user_id,
       COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS registration_ts,
       TRIM(registration_ip) AS registration_ip, source_row
FROM app_users

-- view: mobile_verified
SELECT NULLIF(TRIM(user_id), '') AS user_id,
       MIN(COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d'))) AS mobile_verified_at
FROM bonus_redeems
WHERE file_kind = 'mobile_verification' AND NULLIF(TRIM(user_id), '') IS NOT NULL
  AND COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NOT NULL
GROUP BY 1

-- view: dim_user
-- uses: users_parsed, ip_best, mobile_verified
SELECT f.user_id, f.registration_ts, f.registration_ip,
       ip_best.country_code AS registration_country_code, ip_best.country_name AS registration_country_name,
       mv.mobile_verified_at IS NOT NULL AS mobile_verified, mv.mobile_verified_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_ts, source_row) AS rn
                     FROM users_parsed WHERE user_id IS NOT NULL AND registration_ts IS NOT NULL) WHERE rn = 1) f
LEFT JOIN ip_best ON f.registration_ip = ip_best.ip
LEFT JOIN mobile_verified mv ON mv.user_id = f.user_id

-- view: activity
SELECT TRIM(user_id) AS user_id,
       COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS event_ts,
       type AS activity_type, title AS activity_title, source_file AS source_file_name, source_row AS source_row_number
FROM app_activity
WHERE NULLIF(TRIM(user_id), '') IS NOT NULL AND type IS NOT NULL
  AND COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NOT NULL

-- view: payments_parsed
SELECT NULLIF(TRIM(user_id), '') AS user_id,
       COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS payment_ts,
       purpose,
       CASE WHEN regexp_full_match(TRIM(REPLACE(UPPER(TRIM(amount)), 'SGD', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(TRIM(REPLACE(UPPER(TRIM(amount)), 'SGD', '')) AS DECIMAL(12,2)) END AS cash_amount_sgd,
       CASE WHEN regexp_full_match(TRIM(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(TRIM(points) AS DECIMAL(38,18))) AS BIGINT) END AS points_credited,
       source_file AS source_file_name, source_row AS source_row_number
FROM app_payments

-- view: topups
-- uses: payments_parsed
SELECT user_id, payment_ts, purpose, cash_amount_sgd, points_credited,
       CAST(144 AS DECIMAL(12,2)) AS points_per_sgd,
       CASE WHEN cash_amount_sgd = 0 THEN NULL
            WHEN abs(cash_amount_sgd - 500) <= 0.01 THEN 'SGD500'
            WHEN abs(cash_amount_sgd - 200) <= 0.01 THEN 'SGD200'
            WHEN abs(cash_amount_sgd - 100) <= 0.01 THEN 'SGD100'
            WHEN abs(cash_amount_sgd - 50) <= 0.01 OR cash_amount_sgd BETWEEN 49 AND 55 THEN 'SGD50'
            ELSE 'SGD' || CAST(CAST(round_even(CAST(cash_amount_sgd AS DOUBLE), 0) AS BIGINT) AS VARCHAR) END AS package_code,
       source_file_name, source_row_number
FROM payments_parsed
WHERE user_id IS NOT NULL AND purpose IS NOT NULL AND payment_ts IS NOT NULL
  AND cash_amount_sgd IS NOT NULL AND points_credited IS NOT NULL

-- view: ledger_candidates
-- uses: payments_parsed
SELECT *, CASE WHEN user_id IS NULL THEN 'blank_user' WHEN ledger_ts IS NULL THEN 'bad_timestamp'
               WHEN points_delta IS NULL THEN 'bad_points' WHEN points_delta = 0 THEN 'zero_delta' END AS reason
FROM (
  SELECT user_id, payment_ts AS ledger_ts, 'PURCHASE_TOP_UP' AS entry_type, points_credited AS points_delta,
         'paid' AS points_source, cash_amount_sgd AS related_cash_amount_sgd, 'SGD' AS related_cash_currency,
         CAST(NULL AS VARCHAR) AS promo_type, source_file_name, source_row_number
  FROM payments_parsed WHERE purpose IS NOT NULL AND cash_amount_sgd IS NOT NULL
  UNION ALL
  SELECT NULLIF(TRIM(user_id), ''),
         COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')),
         CASE WHEN UPPER(TRIM(type)) = 'TOP_UP' THEN 'BALANCE_CREDIT' ELSE 'USAGE_REDEEM' END,
         CASE WHEN UPPER(TRIM(type)) = 'TOP_UP' THEN 1 ELSE -1 END *
         CASE WHEN regexp_full_match(TRIM(point_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(TRIM(point_amount) AS DECIMAL(38,18))) AS BIGINT) END,
         CASE WHEN UPPER(TRIM(type)) = 'TOP_UP' THEN 'balance_credit' ELSE 'consumption' END,
         NULL, NULL, NULL, source_file, source_row
  FROM point_moves WHERE type IS NOT NULL
  UNION ALL
  SELECT NULLIF(TRIM(user_id), ''),
         COALESCE(TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d %H:%M:%S'),
                  TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d')),
         CASE file_kind WHEN 'mobile_verification' THEN 'MOBILE_VERIFICATION_BONUS'
                        WHEN 'promocode' THEN 'PROMO_CODE_BONUS' ELSE 'PROMO_RELOAD_BONUS' END,
         CASE WHEN regexp_full_match(TRIM(point), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(TRIM(point) AS DECIMAL(38,18))) AS BIGINT) END,
         'free_claim', NULL, NULL,
         CASE WHEN file_kind IN ('promocode', 'reload') THEN TRIM(promo_type) END,
         source_file, source_row
  FROM bonus_redeems
  WHERE file_kind = 'mobile_verification'
     OR (file_kind IN ('promocode', 'reload') AND promo_type IS NOT NULL
         AND NOT starts_with(lower(TRIM(promo_type)), 'dev_testing'))
)

-- view: ledger
-- uses: ledger_candidates
SELECT user_id, ledger_ts, entry_type, points_delta, points_source,
       CAST(related_cash_amount_sgd AS DECIMAL(12,2)) AS related_cash_amount_sgd, related_cash_currency,
       promo_type, source_file_name, source_row_number
FROM ledger_candidates WHERE reason IS NULL

-- view: account_state
-- uses: dim_user, activity, ledger
SELECT d.user_id,
       COALESCE(l.bal, 0) AS current_points_balance, COALESCE(l.paid, 0) AS total_points_earned_paid,
       COALESCE(l.free, 0) AS total_points_earned_free, COALESCE(l.spent, 0) AS total_points_spent,
       COALESCE(a.launches, 0) AS total_launch_count, COALESCE(a.terms, 0) AS total_terminate_count,
       COALESCE(a.launches, 0) - COALESCE(a.terms, 0) AS current_vps_live,
       a.last_activity_ts, l.last_ledger_ts
FROM dim_user d
LEFT JOIN (SELECT user_id, SUM(points_delta) AS bal,
                  SUM(CASE WHEN points_delta > 0 AND points_source = 'paid' THEN points_delta END) AS paid,
                  SUM(CASE WHEN points_delta > 0 AND points_source = 'free_claim' THEN points_delta END) AS free,
                  SUM(CASE WHEN points_delta < 0 THEN -points_delta END) AS spent,
                  MAX(ledger_ts) AS last_ledger_ts
           FROM ledger GROUP BY 1) l ON l.user_id = d.user_id
LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE activity_type = 'LAUNCH_SERVER') AS launches,
                  count(*) FILTER (WHERE activity_type = 'TERMINATE_SERVER') AS terms,
                  MAX(event_ts) AS last_activity_ts
           FROM activity GROUP BY 1) a ON a.user_id = d.user_id

-- view: user_daily_activity
-- uses: activity
SELECT CAST(event_ts AS DATE) AS activity_date, user_id, count(*) AS total_events,
       count(*) FILTER (WHERE activity_type = 'LAUNCH_SERVER') AS launch_count,
       count(*) FILTER (WHERE activity_type = 'TERMINATE_SERVER') AS terminate_count,
       count(*) FILTER (WHERE activity_type = 'REBOOT_SERVER') AS reboot_count,
       count(*) FILTER (WHERE activity_type = 'SUSPEND_SERVER') AS suspend_count,
       count(*) FILTER (WHERE activity_type NOT IN ('LAUNCH_SERVER', 'TERMINATE_SERVER', 'REBOOT_SERVER', 'SUSPEND_SERVER')) AS other_activity_count
FROM activity GROUP BY 1, 2

-- view: user_daily_points
-- uses: ledger, topups
SELECT p.activity_date, p.user_id, p.points_earned_paid, p.points_earned_free, p.points_spent, p.net_points_delta,
       SUM(p.net_points_delta) OVER (PARTITION BY p.user_id ORDER BY p.activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_of_day_balance,
       COALESCE(t.n, 0) AS topup_count, CAST(COALESCE(t.s, 0) AS DECIMAL(22,2)) AS topup_sum_sgd
FROM (SELECT CAST(ledger_ts AS DATE) AS activity_date, user_id,
             COALESCE(SUM(CASE WHEN points_delta > 0 AND points_source = 'paid' THEN points_delta END), 0) AS points_earned_paid,
             COALESCE(SUM(CASE WHEN points_delta > 0 AND points_source = 'free_claim' THEN points_delta END), 0) AS points_earned_free,
             COALESCE(SUM(CASE WHEN points_delta < 0 THEN -points_delta END), 0) AS points_spent,
             SUM(points_delta) AS net_points_delta
      FROM ledger GROUP BY 1, 2) p
LEFT JOIN (SELECT CAST(payment_ts AS DATE) AS d, user_id, count(*) AS n, SUM(cash_amount_sgd) AS s
           FROM topups GROUP BY 1, 2) t ON t.d = p.activity_date AND t.user_id = p.user_id

-- view: platform_daily
-- uses: dim_user, user_daily_activity, user_daily_points
SELECT a.activity_date,
       COALESCE(s.n, 0) AS new_signups, COALESCE(v.n, 0) AS mobile_verified_new,
       a.active_users, a.new_vps_created, a.vps_terminated, a.new_vps_created - a.vps_terminated AS net_vps_change,
       COALESCE(p.topups_count, 0) AS topups_count, CAST(COALESCE(p.topups_sum_sgd, 0) AS DECIMAL(22,2)) AS topups_sum_sgd,
       COALESCE(p.payer_count, 0) AS payer_count, COALESCE(p.points_earned_paid, 0) AS points_earned_paid,
       COALESCE(p.points_earned_free, 0) AS points_earned_free, COALESCE(p.points_spent, 0) AS points_spent,
       COALESCE(p.net_points_delta, 0) AS net_points_delta
FROM (SELECT activity_date, count(*) AS active_users, SUM(launch_count) AS new_vps_created,
             SUM(terminate_count) AS vps_terminated FROM user_daily_activity GROUP BY 1) a
LEFT JOIN (SELECT CAST(registration_ts AS DATE) AS d, count(*) AS n FROM dim_user GROUP BY 1) s ON s.d = a.activity_date
LEFT JOIN (SELECT CAST(mobile_verified_at AS DATE) AS d, count(*) AS n FROM dim_user
           WHERE mobile_verified_at IS NOT NULL GROUP BY 1) v ON v.d = a.activity_date
LEFT JOIN (SELECT activity_date, SUM(topup_count) AS topups_count, SUM(topup_sum_sgd) AS topups_sum_sgd,
                  count(*) FILTER (WHERE topup_count > 0) AS payer_count,
                  SUM(points_earned_paid) AS points_earned_paid, SUM(points_earned_free) AS points_earned_free,
                  SUM(points_spent) AS points_spent, SUM(net_points_delta) AS net_points_delta
           FROM user_daily_points GROUP BY 1) p ON p.activity_date = a.activity_date

-- view: ads_landed
SELECT CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date_day, campaign_id, campaign_name, campaign_type,
       campaign_status, ad_group_id, keyword_id, keyword_text, keyword_match_type, device, impressions, clicks,
       cost_micros / 1000000.0 AS spend, COALESCE(conversions, 0.0) AS conversions,
       COALESCE(conversions_value, 0.0) AS conversions_value
FROM (SELECT *, row_number() OVER (PARTITION BY date, campaign_id, ad_group_id, keyword_id, device
                                   ORDER BY extracted_at DESC NULLS LAST, conversions DESC NULLS LAST,
                                            conversions_value DESC NULLS LAST) AS rn
      FROM ads_keyword_daily) WHERE rn = 1

-- view: social_landed
SELECT date, ad_account_id, campaign_id, campaign_name, adset_id, ad_id, ad_name, impressions, reach, clicks, spend,
       COALESCE(v_link, 0) AS link_clicks, COALESCE(v_mobile, v_omni, v_app, 0) AS app_installs,
       COALESCE(v_purchase, 0) AS purchases, COALESCE(pv, 0.0) AS purchase_value
FROM (
  SELECT *,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(a.value) AS DECIMAL(38,18))) AS BIGINT) END
       FROM (SELECT unnest(list_filter(actions, lambda x: x.action_type = 'link_click'))) t(a) LIMIT 1) AS v_link,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(a.value) AS DECIMAL(38,18))) AS BIGINT) END
       FROM (SELECT unnest(list_filter(actions, lambda x: x.action_type = 'mobile_app_install'))) t(a) LIMIT 1) AS v_mobile,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(a.value) AS DECIMAL(38,18))) AS BIGINT) END
       FROM (SELECT unnest(list_filter(actions, lambda x: x.action_type = 'omni_app_install'))) t(a) LIMIT 1) AS v_omni,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(a.value) AS DECIMAL(38,18))) AS BIGINT) END
       FROM (SELECT unnest(list_filter(actions, lambda x: x.action_type = 'app_install'))) t(a) LIMIT 1) AS v_app,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(a.value) AS DECIMAL(38,18))) AS BIGINT) END
       FROM (SELECT unnest(list_filter(actions, lambda x: x.action_type = 'purchase'))) t(a) LIMIT 1) AS v_purchase,
    (SELECT CASE WHEN regexp_full_match(TRIM(a.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRIM(a.value) AS DOUBLE) END
       FROM (SELECT unnest(list_filter(action_values, lambda x: x.action_type = 'purchase'))) t(a) LIMIT 1) AS pv
  FROM (SELECT *, row_number() OVER (PARTITION BY date, ad_account_id, ad_id
                                     ORDER BY extracted_at DESC NULLS LAST, spend DESC NULLS LAST, impressions DESC NULLS LAST) AS rn
        FROM social_ad_insights) WHERE rn = 1)

-- view: search_landed
SELECT dataset, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date_day, query, page, country, device,
       COALESCE(clicks, 0) AS clicks, COALESCE(impressions, 0) AS impressions, ctr, position
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, date, query, page, country, device
                                   ORDER BY extracted_at DESC NULLS LAST, impressions DESC NULLS LAST) AS rn
      FROM search_performance) WHERE rn = 1

-- view: installs_landed
SELECT date, country, platform, app_id, agency, media_source, campaign,
       CASE WHEN media_source IN ('(organic)', 'organic', 'Organic', '') THEN 'organic' ELSE 'paid' END AS channel_type,
       impressions, clicks, installs, total_revenue, total_cost, user_sign_up_unique_users, af_purchase_event_counter
FROM (SELECT *, row_number() OVER (PARTITION BY date, country, platform, app_id, media_source, campaign
                                   ORDER BY extracted_at DESC NULLS LAST, installs DESC NULLS LAST) AS rn
      FROM (SELECT * REPLACE (COALESCE(country, '(unknown)') AS country, COALESCE(agency, '(none)') AS agency,
                              COALESCE(media_source, '(organic)') AS media_source, COALESCE(campaign, '(none)') AS campaign)
            FROM install_reports)) WHERE rn = 1

-- view: web_landed
SELECT CAST(TRY_STRPTIME(date, '%Y%m%d') AS DATE) AS date_day, session_source, session_medium, session_campaign_name,
       landing_page, device_category, country, sessions, total_users, new_users, bounce_rate, screen_page_views,
       average_session_duration, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY date, session_source, session_medium, session_campaign_name,
                                   landing_page, device_category, country
                                   ORDER BY extracted_at DESC NULLS LAST, sessions DESC NULLS LAST) AS rn
      FROM (SELECT date, session_source, session_medium, session_campaign_name, landing_page, device_category, country, extracted_at,
                   CASE WHEN regexp_full_match(TRIM(sessions), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(sessions) AS DECIMAL(38,18))) AS BIGINT) END AS sessions,
                   CASE WHEN regexp_full_match(TRIM(total_users), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(total_users) AS DECIMAL(38,18))) AS BIGINT) END AS total_users,
                   CASE WHEN regexp_full_match(TRIM(new_users), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(new_users) AS DECIMAL(38,18))) AS BIGINT) END AS new_users,
                   CASE WHEN regexp_full_match(TRIM(bounce_rate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRIM(bounce_rate) AS DOUBLE) END AS bounce_rate,
                   CASE WHEN regexp_full_match(TRIM(screen_page_views), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(screen_page_views) AS DECIMAL(38,18))) AS BIGINT) END AS screen_page_views,
                   CASE WHEN regexp_full_match(TRIM(average_session_duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRIM(average_session_duration) AS DOUBLE) END AS average_session_duration,
                   CASE WHEN regexp_full_match(TRIM(event_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(TRIM(event_count) AS DECIMAL(38,18))) AS BIGINT) END AS event_count
            FROM web_traffic)) WHERE rn = 1

-- view: exec_daily
-- uses: ads_landed, social_landed, search_landed, installs_landed, platform_daily
SELECT date_day, channel, channel_type, CAST(SUM(spend) AS DOUBLE) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(installs) AS BIGINT) AS installs,
       CAST(SUM(signups) AS BIGINT) AS signups, CAST(SUM(conversions) AS DOUBLE) AS conversions,
       CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM (
  SELECT date_day, 'google_ads' AS channel, 'paid' AS channel_type, COALESCE(spend, 0) AS spend, COALESCE(clicks, 0) AS clicks,
         COALESCE(impressions, 0) AS impressions, 0 AS installs, 0 AS signups, COALESCE(conversions, 0) AS conversions,
         COALESCE(conversions_value, 0) AS revenue FROM ads_landed
  UNION ALL
  SELECT date, 'meta_ads', 'paid', COALESCE(spend, 0), COALESCE(clicks, 0), COALESCE(impressions, 0), app_installs, 0,
         app_installs, purchase_value FROM social_landed
  UNION ALL
  SELECT date_day, 'organic_search', 'organic', 0, clicks, impressions, 0, 0, 0, 0 FROM search_landed WHERE dataset = 'daily_totals'
  UNION ALL
  SELECT date, 'appsflyer_' || channel_type, channel_type, COALESCE(total_cost, 0), CAST(COALESCE(clicks, 0) AS BIGINT),
         CAST(COALESCE(impressions, 0) AS BIGINT), CAST(COALESCE(installs, 0) AS BIGINT),
         CAST(COALESCE(user_sign_up_unique_users, 0) AS BIGINT), COALESCE(installs, 0), COALESCE(total_revenue, 0)
  FROM installs_landed
  UNION ALL
  SELECT activity_date, 'app_revenue', 'app', 0, 0, 0, 0, new_signups, payer_count, CAST(topups_sum_sgd AS DOUBLE)
  FROM platform_daily
) GROUP BY 1, 2, 3

-- view: cohort_users
-- uses: dim_user, activity, topups
SELECT d.user_id, d.registration_ts,
       CAST(date_trunc('week', CAST(d.registration_ts AS DATE)) AS DATE) AS cohort_week,
       CAST(date_trunc('month', CAST(d.registration_ts AS DATE)) AS DATE) AS cohort_month,
       d.mobile_verified_at AS verified_at, v.first_vps_at, p.first_paid_at,
       CAST(CAST(d.mobile_verified_at AS DATE) - CAST(d.registration_ts AS DATE) AS INTEGER) AS days_to_verify,
       CAST(CAST(v.first_vps_at AS DATE) - CAST(d.registration_ts AS DATE) AS INTEGER) AS days_to_vps,
       CAST(CAST(p.first_paid_at AS DATE) - CAST(d.registration_ts AS DATE) AS INTEGER) AS days_to_paid,
       CASE WHEN d.registration_country_name IS NULL OR d.registration_country_name = '' THEN 'Unknown'
            ELSE d.registration_country_name END AS country
FROM dim_user d
LEFT JOIN (SELECT user_id, MIN(event_ts) AS first_vps_at FROM activity WHERE activity_type = 'LAUNCH_SERVER' GROUP BY 1) v USING (user_id)
LEFT JOIN (SELECT user_id, MIN(payment_ts) AS first_paid_at FROM topups GROUP BY 1) p USING (user_id)

-- view: business_dates
SELECT 'app_users' AS table_name, CAST(COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS DATE) AS d FROM app_users
UNION ALL SELECT 'app_activity', CAST(COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS DATE) FROM app_activity
UNION ALL SELECT 'app_payments', CAST(COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS DATE) FROM app_payments
UNION ALL SELECT 'point_moves', CAST(COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) AS DATE) FROM point_moves
UNION ALL SELECT 'bonus_redeems', CAST(COALESCE(TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d %H:%M:%S'),
                                                TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d')) AS DATE) FROM bonus_redeems
UNION ALL SELECT 'ip_lookups', CAST(timezone('UTC', looked_up_at) AS DATE) FROM ip_lookups
UNION ALL SELECT 'ads_keyword_daily', CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) FROM ads_keyword_daily
UNION ALL SELECT 'social_ad_insights', date FROM social_ad_insights
UNION ALL SELECT 'search_performance', CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) FROM search_performance
UNION ALL SELECT 'web_traffic', CAST(TRY_STRPTIME(date, '%Y%m%d') AS DATE) FROM web_traffic
UNION ALL SELECT 'install_reports', date FROM install_reports
UNION ALL SELECT 'posts', CAST(TRY_STRPTIME(TRIM(created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) FROM posts

-- view: channel_changes
-- uses: exec_daily
SELECT channel, metric,
       COALESCE(SUM(v) FILTER (WHERE date_day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'), 0) AS current,
       COALESCE(SUM(v) FILTER (WHERE date_day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'), 0) AS previous
FROM (UNPIVOT (SELECT date_day, channel, spend, CAST(revenue AS DOUBLE) AS revenue, conversions,
                      CAST(clicks AS DOUBLE) AS clicks, CAST(installs AS DOUBLE) AS installs, CAST(signups AS DOUBLE) AS signups
               FROM exec_daily WHERE date_day BETWEEN DATE '2024-11-01' AND DATE '2024-12-31')
      ON spend, revenue, conversions, clicks, installs, signups INTO NAME metric VALUE v)
GROUP BY 1, 2

-- view: detected_changes
-- uses: channel_changes
SELECT *, CASE WHEN abs(pct_change) >= 25 THEN 'high' WHEN abs(pct_change) >= 15 THEN 'medium' ELSE 'low' END AS significance,
       CASE WHEN abs_change > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (ORDER BY abs(abs_change) DESC, metric) AS INTEGER) AS impact_rank
FROM (
  SELECT m.metric, COALESCE(SUM(current), 0) AS current, COALESCE(SUM(previous), 0) AS previous,
         COALESCE(SUM(current), 0) - COALESCE(SUM(previous), 0) AS abs_change,
         CASE WHEN COALESCE(SUM(previous), 0) <> 0 THEN 100.0 * (COALESCE(SUM(current), 0) - SUM(previous)) / SUM(previous) ELSE 0 END AS pct_change,
         ANY_VALUE(m.a) AS min_abs, ANY_VALUE(m.p) AS min_pct
  FROM (VALUES ('spend', 50, 10), ('revenue', 50, 10), ('conversions', 5, 15), ('clicks', 100, 10),
               ('installs', 10, 15), ('signups', 5, 15)) m(metric, a, p)
  LEFT JOIN channel_changes c ON c.metric = m.metric GROUP BY m.metric)
WHERE abs(abs_change) >= min_abs AND abs(pct_change) >= min_pct

-- view: kpi_periods
-- uses: exec_daily, web_landed
SELECT SUM(spend) FILTER (WHERE cur AND paid) AS spend_c, SUM(spend) FILTER (WHERE prv AND paid) AS spend_p,
       SUM(conversions) FILTER (WHERE cur AND paid) AS conv_c, SUM(conversions) FILTER (WHERE prv AND paid) AS conv_p,
       SUM(clicks) FILTER (WHERE cur AND paid) AS clicks_c, SUM(clicks) FILTER (WHERE prv AND paid) AS clicks_p,
       SUM(revenue) FILTER (WHERE cur AND paid) AS rev_c, SUM(revenue) FILTER (WHERE prv AND paid) AS rev_p,
       SUM(clicks) FILTER (WHERE cur AND channel = 'organic_search') AS org_c,
       SUM(clicks) FILTER (WHERE prv AND channel = 'organic_search') AS org_p,
       (SELECT SUM(sessions) FROM web_landed WHERE date_day BETWEEN DATE '2024-12-02' AND DATE '2024-12-31') AS ses_c,
       (SELECT SUM(sessions) FROM web_landed WHERE date_day BETWEEN DATE '2024-11-02' AND DATE '2024-12-01') AS ses_p
FROM (SELECT *, date_day BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AS cur,
             date_day BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AS prv, channel_type = 'paid' AS paid FROM exec_daily)
