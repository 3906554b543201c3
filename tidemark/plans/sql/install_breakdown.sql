-- uses: installs_landed
WITH r AS (SELECT * FROM installs_landed WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     tot AS (SELECT SUM(COALESCE(installs, 0)) AS all_installs FROM r),
     l AS (SELECT 'platform' AS dimension, platform AS value, * EXCLUDE (platform) FROM r
           UNION ALL BY NAME SELECT 'country' AS dimension, country AS value, * EXCLUDE (country) FROM r
           UNION ALL BY NAME SELECT 'media_source' AS dimension, media_source AS value, * EXCLUDE (media_source) FROM r),
     g AS (SELECT dimension, value, SUM(COALESCE(installs, 0)) AS installs, SUM(COALESCE(clicks, 0)) AS clicks,
                  SUM(COALESCE(total_cost, 0)) AS cost, SUM(COALESCE(total_revenue, 0)) AS revenue,
                  SUM(COALESCE(user_sign_up_unique_users, 0)) AS signups FROM l GROUP BY 1, 2)
SELECT g.*, CASE WHEN all_installs <> 0 THEN 100.0 * installs / all_installs ELSE 0 END AS install_share_pct,
       CASE WHEN installs <> 0 THEN cost / installs ELSE 0 END AS cpi,
       CASE WHEN clicks <> 0 THEN 100.0 * installs / clicks ELSE 0 END AS click_to_install_pct
FROM g, tot
