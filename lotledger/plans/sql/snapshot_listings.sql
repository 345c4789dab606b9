-- The row that counts for each sale in each snapshot.
SELECT * EXCLUDE (origin)
FROM keyed_sales
WHERE origin = 'rolling'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, borough, block, lot, unit, sale_day ORDER BY row_id DESC) = 1
