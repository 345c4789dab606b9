-- The published sales that have a borough and a neighborhood.
SELECT * FROM borough_sales WHERE neighborhood IS NOT NULL
