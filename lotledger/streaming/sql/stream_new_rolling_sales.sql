SELECT DISTINCT borough, block, lot, unit, sale_day, sale_price
FROM keyed_sales
WHERE origin = 'rolling' AND sale_price >= 125000
