-- uses: dim_user
SELECT * FROM dim_user
