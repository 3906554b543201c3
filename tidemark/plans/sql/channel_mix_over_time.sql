-- uses: exec_daily
WITH g AS (SELECT CAST(date_trunc('week', date_day) AS DATE) AS week_start, channel, SUM(spend) AS spend, SUM(installs) AS installs
           FROM exec_daily GROUP BY 1, 2)
SELECT week_start, channel, spend, installs,
       CASE WHEN SUM(spend) OVER w <> 0 THEN 100.0 * spend / SUM(spend) OVER w ELSE 0 END AS spend_share_pct,
       CASE WHEN SUM(installs) OVER w <> 0 THEN 100.0 * installs / SUM(installs) OVER w ELSE 0 END AS install_share_pct
FROM g WINDOW w AS (PARTITION BY week_start)
