SELECT
    t.borough, zoning,
    count(DISTINCT lot_id) AS lot_count,
    count(*) FILTER (row_id IS NULL) AS unsold_lots,
    count(row_id) AS sale_count,
    (lot_count - unsold_lots) / lot_count AS sold_share
FROM tax_lots AS t
LEFT JOIN dated_sales USING (borough, block, lot)
GROUP BY t.borough, zoning
