WITH runs AS (
    SELECT
        *,
        serial - row_number() OVER (PARTITION BY borough, block, lot, unit, sale_day, sale_price ORDER BY serial) AS run
    FROM snapshot_listings
    JOIN snapshot_calendar USING (snapshot_date)
)
SELECT
    borough, block, lot, unit, sale_day,
    min(snapshot_date) AS valid_from,
    last(next_snapshot ORDER BY serial) AS valid_to,
    sale_price,
    (row_number() OVER (PARTITION BY borough, block, lot, unit, sale_day ORDER BY valid_from))::INTEGER AS version
FROM runs
GROUP BY borough, block, lot, unit, sale_day, sale_price, run
