SELECT
    borough, first_listed,
    count(*) AS new_sales,
    median(first_listed - sale_day) AS median_days,
    max(first_listed - sale_day)::INTEGER AS max_days,
    count(*) FILTER (first_listed - sale_day > 60) AS late_sales
FROM merge_rolling_snapshots
WHERE first_listed > (SELECT min(snapshot_date) FROM rolling_sales)
GROUP BY borough, first_listed
