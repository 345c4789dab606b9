SELECT
    borough,
    month(sale_date)::INTEGER AS month_of_year,
    count(*) AS sale_count,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS volume_share,
    median(sale_price / yearly_median) AS price_index
FROM (SELECT *, median(sale_price) OVER (PARTITION BY borough, sale_year) AS yearly_median FROM borough_sales)
GROUP BY borough, month_of_year
