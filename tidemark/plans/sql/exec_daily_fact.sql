-- uses: exec_daily
SELECT * FROM exec_daily
