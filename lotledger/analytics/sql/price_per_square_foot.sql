SELECT
    borough, neighborhood, sale_year,
    count(*) AS sale_count,
    quantile_cont(sale_price / gross_square_feet, 0.25) AS p25,
    quantile_cont(sale_price / gross_square_feet, 0.5) AS p50,
    quantile_cont(sale_price / gross_square_feet, 0.75) AS p75
FROM neighborhood_sales
WHERE gross_square_feet > 0
GROUP BY ALL
