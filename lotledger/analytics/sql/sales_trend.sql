SELECT sale_year, borough, count(*) AS sale_count, sum(sale_price) AS total_price, median(sale_price) AS median_price
FROM dated_sales
GROUP BY sale_year, borough
