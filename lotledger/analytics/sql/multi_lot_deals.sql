SELECT
    borough, block, sale_day, sale_price,
    count(DISTINCT lot) AS lot_count,
    count(*) AS row_count,
    sale_price / lot_count AS price_per_lot,
    sale_price * (row_count - 1) AS overstated_by
FROM lot_sales
GROUP BY borough, block, sale_day, sale_price
HAVING lot_count >= 2
