-- uses: installs_landed
WITH r AS (SELECT * FROM installs_landed WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     p AS (SELECT platform, SUM(COALESCE(impressions, 0)) AS impressions, SUM(COALESCE(clicks, 0)) AS clicks,
                  SUM(COALESCE(installs, 0)) AS installs, SUM(COALESCE(user_sign_up_unique_users, 0)) AS signups
           FROM (SELECT 'total' AS platform, * EXCLUDE (platform) FROM r
                 UNION ALL BY NAME SELECT * FROM r WHERE platform IN ('ios', 'android')) GROUP BY 1),
     full_p AS (SELECT n.platform, COALESCE(impressions, 0) AS impressions, COALESCE(clicks, 0) AS clicks,
                       COALESCE(installs, 0) AS installs, COALESCE(signups, 0) AS signups
                FROM (SELECT unnest(['ios', 'android', 'total']) AS platform) n LEFT JOIN p USING (platform)),
     t AS (SELECT installs AS all_installs FROM full_p WHERE platform = 'total')
SELECT platform, impressions, clicks, installs, signups,
       CASE WHEN clicks <> 0 THEN 100.0 * installs / clicks ELSE 0 END AS click_to_install_pct,
       CASE WHEN installs <> 0 THEN 100.0 * signups / installs ELSE 0 END AS install_to_signup_pct,
       CASE WHEN all_installs <> 0 THEN 100.0 * installs / all_installs ELSE 0 END AS install_share_pct
FROM full_p, t
