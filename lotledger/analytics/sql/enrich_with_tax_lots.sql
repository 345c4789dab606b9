SELECT
    row_id, sale_price, lot_id, zoning, lot_area, floors, x_feet, y_feet,
    if(lot_area > 0, sale_price / lot_area, NULL) AS price_per_lot_foot
FROM dated_sales
LEFT JOIN tax_lots USING (borough, block, lot)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lot_id) = 1
