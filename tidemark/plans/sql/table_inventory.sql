-- uses: business_dates
SELECT table_name, count(*) AS row_count, min(d) AS min_date, max(d) AS max_date FROM business_dates GROUP BY 1
