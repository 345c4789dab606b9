-- The published sales that have a borough.
SELECT * FROM dated_sales WHERE borough IS NOT NULL
