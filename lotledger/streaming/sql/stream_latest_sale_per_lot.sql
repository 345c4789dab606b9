SELECT
    borough, block, lot, row_id, sale_date, sale_price,
    count(*) OVER (PARTITION BY borough, block, lot) AS sale_count
FROM lot_sales
QUALIFY row_number() OVER (PARTITION BY borough, block, lot ORDER BY sale_date DESC, row_id DESC) = 1
