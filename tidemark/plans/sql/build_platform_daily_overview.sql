-- uses: platform_daily
SELECT * FROM platform_daily
