SELECT
    borough, neighborhood,
    count(*) FILTER (is_house) AS house_count,
    count(*) FILTER (is_flat) AS flat_count,
    count(*) FILTER (NOT is_house AND NOT is_flat) AS other_count,
    median(sale_price) FILTER (is_house) AS house_median,
    median(sale_price) FILTER (is_flat) AS flat_median,
    median(sale_price) FILTER (NOT is_house AND NOT is_flat) AS other_median
FROM neighborhood_sales
GROUP BY borough, neighborhood
