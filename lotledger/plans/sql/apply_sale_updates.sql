WITH latest AS (
    SELECT
        row_id,
        any_value(
            COLUMNS(['address', 'apartment_number', 'sale_price', 'sale_date']) ORDER BY updated_at DESC, update_id DESC
        ) AS "\0",
        count(*) AS updates
    FROM sale_updates
    GROUP BY row_id
)
SELECT
    row_id,
    coalesce(u.address, s.address) AS address,
    coalesce(u.apartment_number, s.apartment_number) AS apartment_number,
    coalesce(u.sale_price, s.sale_price) AS sale_price,
    coalesce(u.sale_date, s.sale_date) AS sale_date,
    coalesce(u.updates, 0) AS update_count
FROM sales_raw AS s
LEFT JOIN latest AS u USING (row_id)
