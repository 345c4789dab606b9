WITH months AS (
    SELECT borough, unnest(range(DATE '2003-01-01', DATE '2023-01-01', INTERVAL 1 MONTH))::DATE AS sale_month
    FROM (SELECT DISTINCT borough FROM borough_sales)
)
SELECT
    m.borough, sale_month,
    count(row_id) FILTER (sale_day >= sale_month) AS sale_count,
    count(row_id) AS trailing_count,
    median(sale_price) AS trailing_median
FROM months AS m
LEFT JOIN borough_sales AS s
    ON s.borough = m.borough AND sale_day >= sale_month - INTERVAL 11 MONTH AND sale_day < sale_month + INTERVAL 1 MONTH
GROUP BY m.borough, sale_month
