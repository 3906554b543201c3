-- uses: topups
WITH l AS (SELECT user_id, CAST(SUM(cash_amount_sgd) AS DOUBLE) AS ltv FROM topups GROUP BY 1 HAVING SUM(cash_amount_sgd) > 0),
     s AS (SELECT min(ltv) AS lo, max(ltv) AS hi, count(*) AS payers, quantile_cont(ltv, 0.5) AS median_ltv, avg(ltv) AS mean_ltv FROM l),
     b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE LEAST(CAST(floor((ltv - lo) / ((hi - lo) / 30.0)) AS INTEGER), 29) END AS bin, count(*) AS users
           FROM l, s GROUP BY 1),
     g AS (SELECT CAST(unnest(range(0, 30)) AS INTEGER) AS bin)
SELECT g.bin, lo + g.bin * (hi - lo) / 30.0 AS bin_start, lo + (g.bin + 1) * (hi - lo) / 30.0 AS bin_end,
       COALESCE(b.users, 0) AS users, payers, median_ltv, mean_ltv, hi AS max_ltv
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin WHERE payers > 0
