-- uses: social_landed
SELECT * FROM social_landed
