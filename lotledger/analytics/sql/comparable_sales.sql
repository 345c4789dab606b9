SELECT
    row_id,
    count(*) OVER year_before AS comparable_count,
    avg(sale_price) OVER year_before AS comparable_mean,
    sale_price / comparable_mean AS price_ratio
FROM borough_sales
WHERE block IS NOT NULL
WINDOW year_before AS (
    PARTITION BY borough, block, building_class_category
    ORDER BY sale_day RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
