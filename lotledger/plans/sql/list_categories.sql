SELECT
    building_class_category AS category,
    (row_number() OVER (ORDER BY building_class_category))::INTEGER AS position,
    count(*) AS sale_count
FROM clean_sales_market
GROUP BY building_class_category
