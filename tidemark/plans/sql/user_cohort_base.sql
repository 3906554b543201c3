-- uses: cohort_users
SELECT * EXCLUDE (country) FROM cohort_users
