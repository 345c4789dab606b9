WITH placed AS (
    SELECT sale_year, sale_price, x_feet, y_feet
    FROM dated_sales
    JOIN tax_lots USING (borough, block, lot)
    WHERE x_feet IS NOT NULL AND y_feet IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lot_id) = 1
)
SELECT
    cell_feet,
    floor(x_feet / cell_feet)::INTEGER AS cell_x,
    floor(y_feet / cell_feet)::INTEGER AS cell_y,
    sale_year,
    count(*) AS sale_count,
    median(sale_price) AS median_price
FROM (SELECT *, unnest([1000, 4000, 16000]) AS cell_feet FROM placed)
GROUP BY ALL
