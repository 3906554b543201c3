-- uses: search_landed
SELECT * FROM search_landed
