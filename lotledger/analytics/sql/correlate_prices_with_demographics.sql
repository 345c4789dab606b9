WITH measures AS (
    UNPIVOT (SELECT DISTINCT * FROM zip_demographics)
    ON population, median_income, median_rent INTO NAME measure VALUE amount
), observed AS (
    SELECT a.zip_code, sale_year, measure, median_price AS price, amount::DOUBLE AS amount
    FROM affordability_by_zip AS a
    JOIN measures AS m ON m.zip_code = a.zip_code AND m.survey_year = sale_year AND amount > 0
), grown AS (
    SELECT o.*, o.price / e.price AS price_ratio, o.amount / e.amount AS amount_ratio
    FROM observed AS o
    LEFT JOIN observed AS e ON (e.zip_code, e.measure, e.sale_year + 5) = (o.zip_code, o.measure, o.sale_year)
)
SELECT
    sale_year, measure, count(*) AS zip_count,
    if(
        zip_count >= 3 AND count(DISTINCT price) > 1 AND count(DISTINCT amount) > 1, corr(price, amount), NULL
    ) AS level_correlation,
    count(price_ratio) AS growth_count,
    if(
        growth_count >= 3 AND count(DISTINCT price_ratio) > 1 AND count(DISTINCT amount_ratio) > 1,
        corr(price_ratio, amount_ratio),
        NULL
    ) AS growth_correlation
FROM grown
GROUP BY sale_year, measure
