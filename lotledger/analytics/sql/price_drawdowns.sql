WITH yearly AS (
    SELECT *, max(median_price) OVER (PARTITION BY borough, neighborhood ORDER BY sale_year) AS peak
    FROM neighborhood_price_growth
    WHERE sale_count >= 5
), troughs AS (
    SELECT borough, neighborhood, sale_year AS trough_year, median_price / peak AS trough_ratio, peak
    FROM yearly
    WHERE trough_ratio < 1
    QUALIFY row_number() OVER (PARTITION BY borough, neighborhood ORDER BY trough_ratio, sale_year) = 1
)
SELECT
    borough, neighborhood,
    min(sale_year) FILTER (median_price = t.peak) AS peak_year,
    trough_year, trough_ratio,
    min(sale_year) FILTER (sale_year > trough_year AND median_price >= t.peak) AS recovery_year
FROM troughs AS t
JOIN yearly USING (borough, neighborhood)
GROUP BY ALL
