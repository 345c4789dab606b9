SELECT * FROM clean_sales_market ORDER BY row_id LIMIT 5
