-- uses: channel_changes, detected_changes
WITH c AS (SELECT c.metric, c.channel, c.current - c.previous AS change, d.abs_change
           FROM channel_changes c JOIN detected_changes d USING (metric) WHERE abs(c.current - c.previous) >= 1),
     r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY abs(change) DESC, channel) AS rk FROM c)
SELECT metric, CAST(rk AS INTEGER) AS rank, channel, change,
       CASE WHEN abs_change <> 0 THEN 100.0 * change / abs_change ELSE 0 END AS share_pct
FROM r WHERE rk <= 3
