-- uses: cohort_users
SELECT user_id, 'paid' AS stage, days_to_paid AS days_to_convert FROM cohort_users WHERE days_to_paid BETWEEN 0 AND 90
