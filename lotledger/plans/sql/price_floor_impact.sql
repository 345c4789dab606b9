SELECT
    year(sale_date)::INTEGER AS sale_year,
    borough,
    count(*) FILTER (sale_price IS NULL) AS no_price,
    count(*) FILTER (sale_price <= 0) AS zero_price,
    count(*) FILTER (sale_price > 0 AND sale_price < 125000) AS below_floor,
    count(*) FILTER (sale_price >= 125000) AS kept,
    kept / count(*) AS kept_share
FROM cast_sale_columns
WHERE borough IS NOT NULL AND sale_date IS NOT NULL
GROUP BY sale_year, borough
