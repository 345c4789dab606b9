WITH annual AS (
    SELECT *
    FROM keyed_sales
    WHERE origin = 'annual'
    QUALIFY row_number() OVER (PARTITION BY borough, block, lot, unit, sale_day ORDER BY row_id DESC) = 1
)
SELECT
    borough, block, lot, unit, sale_day,
    a.sale_price AS annual_price,
    r.sale_price AS rolling_price,
    coalesce(a.sale_price, r.sale_price) AS sale_price,
    CASE
        WHEN r.row_id IS NULL THEN 'annual_only'
        WHEN a.row_id IS NULL THEN 'rolling_only'
        WHEN a.sale_price IS NOT DISTINCT FROM r.sale_price THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM annual AS a
FULL JOIN merge_rolling_snapshots AS r USING (borough, block, lot, unit, sale_day)
