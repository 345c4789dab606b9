SELECT
    calendar_year::VARCHAR AS year,
    count(row_id) AS sale_count,
    sum(sale_price) AS total_price,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale
FROM range(2003, 2023) AS years(calendar_year)
LEFT JOIN clean_sales_market ON year(sale_date) = calendar_year
GROUP BY calendar_year
