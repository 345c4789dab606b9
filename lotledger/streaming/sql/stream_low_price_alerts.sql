WITH usual AS (
    SELECT borough, neighborhood, building_class_category, median(sale_price) AS usual_price
    FROM dated_sales
    WHERE sale_year BETWEEN 2019 AND 2021
    GROUP BY ALL
)
SELECT row_id, snapshot_date, borough, neighborhood, building_class_category AS category, sale_price, usual_price
FROM market_rows
JOIN usual USING (borough, neighborhood, building_class_category)
WHERE origin = 'rolling' AND sale_price < 0.75 * usual_price
