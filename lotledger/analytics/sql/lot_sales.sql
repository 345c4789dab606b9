-- The published sales that have a lot.
SELECT * FROM borough_sales WHERE block IS NOT NULL AND lot IS NOT NULL
