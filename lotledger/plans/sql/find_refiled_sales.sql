SELECT
    k.borough, k.block, k.lot, unit, sale_day, k.sale_price,
    count(*) AS copies,
    min(row_id) AS first_row_id,
    count(DISTINCT source_file) > 1 AS spans_files
FROM keyed_sales AS k
JOIN sales_raw USING (row_id)
WHERE origin = 'annual'
GROUP BY ALL
HAVING count(*) > 1
