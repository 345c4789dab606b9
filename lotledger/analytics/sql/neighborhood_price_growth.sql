WITH yearly AS (
    SELECT borough, neighborhood, sale_year, count(*) AS sale_count, median(sale_price) AS median_price
    FROM neighborhood_sales
    GROUP BY ALL
)
SELECT y.*, y.median_price / one.median_price AS ratio_1y, y.median_price / five.median_price AS ratio_5y
FROM yearly AS y
LEFT JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM yearly) AS one USING (borough, neighborhood, sale_year)
LEFT JOIN (SELECT * REPLACE (sale_year + 5 AS sale_year) FROM yearly) AS five USING (borough, neighborhood, sale_year)
