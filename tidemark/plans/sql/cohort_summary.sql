-- uses: cohort_users
SELECT cohort_week AS cohort_start, count(*) AS cohort_size, count(verified_at) AS verified, count(first_vps_at) AS with_vps,
       count(first_paid_at) AS paid,
       round(100.0 * count(verified_at) / count(*), 1) AS verify_rate, round(100.0 * count(first_vps_at) / count(*), 1) AS vps_rate,
       round(100.0 * count(first_paid_at) / count(*), 1) AS paid_rate,
       quantile_cont(days_to_verify, 0.5) AS median_days_to_verify, quantile_cont(days_to_vps, 0.5) AS median_days_to_vps,
       quantile_cont(days_to_paid, 0.5) AS median_days_to_paid
FROM cohort_users GROUP BY 1
