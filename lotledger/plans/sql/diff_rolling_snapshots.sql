WITH earlier AS (
    SELECT l.* REPLACE (next_snapshot AS snapshot_date)
    FROM snapshot_listings AS l
    JOIN snapshot_calendar USING (snapshot_date)
)
SELECT
    snapshot_date, borough, block, lot, unit, sale_day,
    CASE
        WHEN e.row_id IS NULL THEN 'added'
        WHEN l.row_id IS NOT NULL THEN 'repriced'
        WHEN sale_day < snapshot_date - INTERVAL 12 MONTH THEN 'aged_out'
        ELSE 'withdrawn'
    END AS change,
    e.sale_price AS old_price,
    l.sale_price AS new_price
FROM earlier AS e
FULL JOIN snapshot_listings AS l USING (snapshot_date, borough, block, lot, unit, sale_day)
WHERE snapshot_date > (SELECT min(snapshot_date) FROM rolling_sales)
    AND (change <> 'repriced' OR old_price IS DISTINCT FROM new_price)
