SELECT * FROM clean_sales_market WHERE year(sale_date) BETWEEN 2003 AND 2022
