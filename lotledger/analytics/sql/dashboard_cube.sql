SELECT
    grouping(sale_year, borough, building_class_category)::INTEGER AS level,
    sale_year, borough,
    building_class_category AS category,
    count(*) AS sale_count,
    sum(sale_price) AS total_price,
    median(sale_price) AS median_price
FROM dated_sales
GROUP BY CUBE (sale_year, borough, building_class_category)
HAVING count(*) > 0
