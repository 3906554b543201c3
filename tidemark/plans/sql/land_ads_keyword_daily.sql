-- uses: ads_landed
SELECT * FROM ads_landed
