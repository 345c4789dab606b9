WITH sold AS (
    SELECT lot_id, x_feet::BIGINT AS x, y_feet::BIGINT AS y, sale_price
    FROM dated_sales
    JOIN tax_lots USING (borough, block, lot)
    WHERE sale_year = 2022
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY sale_date DESC, row_id DESC) = 1
), near AS (
    SELECT
        t.lot_id, s.lot_id AS neighbor_lot_id, sale_price,
        sqrt((x - x_feet) ** 2 + (y - y_feet) ** 2) AS distance_feet
    FROM tax_lots AS t
    JOIN sold AS s ON x_feet BETWEEN x - 500 AND x + 500 AND y_feet BETWEEN y - 500 AND y + 500
)
SELECT
    lot_id,
    (row_number() OVER (PARTITION BY lot_id ORDER BY distance_feet, neighbor_lot_id))::INTEGER AS place,
    neighbor_lot_id, distance_feet, sale_price
FROM near
WHERE lot_id <> neighbor_lot_id AND distance_feet <= 500
QUALIFY place <= 3
