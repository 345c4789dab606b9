SELECT
    borough, block, lot, unit, sale_day, row_id, sale_price,
    min(snapshot_date) OVER sale AS first_listed,
    snapshot_date AS last_listed,
    coalesce(sale_day >= next_snapshot - INTERVAL 12 MONTH, false) AS withdrawn
FROM snapshot_listings
JOIN snapshot_calendar USING (snapshot_date)
WINDOW sale AS (PARTITION BY borough, block, lot, unit, sale_day)
QUALIFY snapshot_date = max(snapshot_date) OVER sale
