SELECT
    borough, neighborhood,
    count(*) AS house_sales,
    count(*) FILTER (is_match) AS matches,
    matches / house_sales AS match_share,
    median(sale_price) FILTER (is_match) AS median_match_price,
    (row_number() OVER (ORDER BY matches DESC, median_match_price, borough, neighborhood))::INTEGER AS place
FROM (SELECT *, sale_price <= 900000 AND gross_square_feet >= 1500 AS is_match FROM neighborhood_sales)
WHERE is_house AND sale_year >= 2020
GROUP BY borough, neighborhood
HAVING matches > 0
