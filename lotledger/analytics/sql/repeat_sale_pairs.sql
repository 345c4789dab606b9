WITH counted AS (
    SELECT
        *,
        translate(trim(coalesce(apartment_number, ''), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS unit
    FROM lot_sales
    QUALIFY row_id = max(row_id) OVER (PARTITION BY borough, block, lot, unit, sale_day)
)
SELECT
    row_id,
    lag(row_id) OVER home AS previous_row_id,
    borough,
    lag(sale_day) OVER home AS previous_day,
    sale_day,
    (sale_day - previous_day)::INTEGER AS days_held,
    sale_price / lag(sale_price) OVER home AS price_ratio,
    days_held <= 365 AS quick_resale
FROM counted
WINDOW home AS (PARTITION BY borough, block, lot, unit ORDER BY sale_day)
QUALIFY previous_row_id IS NOT NULL
