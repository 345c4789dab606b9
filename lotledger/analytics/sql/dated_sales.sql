-- The market sales of the published years, with what most figures group and filter them by.
SELECT
    *,
    year(sale_date)::INTEGER AS sale_year,
    sale_date::DATE AS sale_day,
    left(building_class_category, 2) IN ('01', '02', '03') AS is_house,
    left(building_class_category, 2) IN ('10', '13', '17') AS is_flat
FROM clean_sales_market
WHERE year(sale_date) BETWEEN 2003 AND 2022
