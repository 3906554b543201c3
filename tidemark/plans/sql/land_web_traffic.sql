-- uses: web_landed
SELECT * FROM web_landed
