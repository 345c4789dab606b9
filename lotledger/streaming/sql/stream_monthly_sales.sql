SELECT
    borough,
    date_trunc('month', sale_day)::DATE AS sale_month,
    count(*) AS sale_count,
    sum(sale_price) AS total_price,
    avg(sale_price) AS mean_price
FROM merge_rolling_snapshots
WHERE sale_price >= 125000
GROUP BY borough, sale_month
