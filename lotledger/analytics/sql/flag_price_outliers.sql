WITH centered AS (
    SELECT
        *,
        median(sale_price) OVER (PARTITION BY borough, neighborhood, building_class_category, sale_year) AS peer_median
    FROM neighborhood_sales
)
SELECT
    row_id, sale_price, peer_median,
    median(abs(sale_price - peer_median)) OVER peers AS peer_deviation,
    if(sale_price > peer_median, 'high', 'low') AS direction
FROM centered
WINDOW peers AS (PARTITION BY borough, neighborhood, building_class_category, sale_year)
QUALIFY count(*) OVER peers >= 5 AND peer_deviation > 0 AND abs(sale_price - peer_median) > 5 * peer_deviation
