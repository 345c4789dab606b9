WITH yearly AS (
    SELECT zip_code, sale_year, count(*) AS sale_count, median(sale_price) AS median_price
    FROM dated_sales
    WHERE zip_code > 0 AND (is_house OR is_flat)
    GROUP BY ALL
)
SELECT
    y.*, survey_year, population,
    if(median_income > 0, median_price / median_income, NULL) AS price_to_income,
    if(median_rent > 0, median_price / (12 * median_rent::DOUBLE), NULL) AS price_to_rent
FROM yearly AS y
ASOF LEFT JOIN zip_demographics AS d ON d.zip_code = y.zip_code AND y.sale_year >= d.survey_year
