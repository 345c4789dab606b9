-- The annual and the rolling sales as they arrived.
SELECT 'annual' AS origin, * FROM sales_raw
UNION ALL BY NAME
SELECT 'rolling' AS origin, * FROM rolling_sales
