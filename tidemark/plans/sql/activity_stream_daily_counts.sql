-- uses: user_daily_activity
SELECT * FROM user_daily_activity
