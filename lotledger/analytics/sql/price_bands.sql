WITH counts AS (
    SELECT
        sale_year, borough,
        list_max([
            low FOR low IN [125000, 250000, 500000, 750000, 1000000, 2000000, 5000000] IF low <= sale_price
        ])::BIGINT AS band_low,
        count(*) AS sale_count
    FROM borough_sales
    GROUP BY ALL
)
SELECT
    *,
    sale_count / sum(sale_count) OVER market AS share,
    sum(sale_count) OVER (market ORDER BY band_low) / sum(sale_count) OVER market AS cumulative_share
FROM counts
WINDOW market AS (PARTITION BY sale_year, borough)
