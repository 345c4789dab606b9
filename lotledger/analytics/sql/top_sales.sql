SELECT
    sale_year, borough,
    (row_number() OVER (PARTITION BY sale_year, borough ORDER BY sale_price DESC, row_id))::INTEGER AS place,
    row_id, neighborhood, address, sale_price
FROM borough_sales
QUALIFY place <= 10
