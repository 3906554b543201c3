-- uses: user_daily_points
SELECT * FROM user_daily_points
