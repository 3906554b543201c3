-- uses: dim_user, topups, ledger
WITH t AS (SELECT CAST(payment_ts AS DATE) AS day, SUM(cash_amount_sgd) AS rev, count(*) AS tx FROM topups
           WHERE CAST(payment_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     s AS (SELECT CAST(registration_ts AS DATE) AS day, count(*) AS su FROM dim_user
           WHERE CAST(registration_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     l AS (SELECT CAST(ledger_ts AS DATE) AS day, SUM(points_delta) AS np FROM ledger
           WHERE CAST(ledger_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
     d AS (SELECT day FROM t UNION SELECT day FROM s UNION SELECT day FROM l),
     j AS (SELECT d.day, CAST(COALESCE(t.rev, 0) AS DECIMAL(22,2)) AS revenue_sgd, COALESCE(t.tx, 0) AS transactions,
                  COALESCE(s.su, 0) AS signups, COALESCE(l.np, 0) AS net_points
           FROM d LEFT JOIN t USING (day) LEFT JOIN s USING (day) LEFT JOIN l USING (day))
SELECT day, revenue_sgd, transactions,
       CASE WHEN transactions > 0 THEN CAST(revenue_sgd AS DOUBLE) / transactions ELSE 0 END AS avg_transaction_sgd,
       signups, net_points,
       SUM(signups) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_signups,
       SUM(net_points) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_net_points
FROM j
