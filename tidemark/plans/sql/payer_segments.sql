-- uses: dim_user, topups
WITH l AS (SELECT d.user_id, COALESCE(SUM(t.cash_amount_sgd), 0) AS ltv
           FROM dim_user d LEFT JOIN topups t USING (user_id) GROUP BY d.user_id),
     s AS (SELECT CASE WHEN ltv = 0 THEN 'Free' WHEN ltv < 50 THEN 'Low' WHEN ltv < 200 THEN 'Mid' ELSE 'Whale' END AS segment, ltv FROM l)
SELECT segment, CASE segment WHEN 'Free' THEN 1 WHEN 'Low' THEN 2 WHEN 'Mid' THEN 3 ELSE 4 END AS seg_order,
       count(*) AS users, CAST(SUM(ltv) AS DECIMAL(22,2)) AS revenue_sgd,
       100.0 * count(*) / SUM(count(*)) OVER () AS pct_users
FROM s GROUP BY segment
