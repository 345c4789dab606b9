-- The annual and rolling rows that have a lot and a date, under their sale key.
SELECT
    origin, row_id, snapshot_date, v.borough, v.block, v.lot,
    translate(
        trim(replace(
            if(contains(address, ','), substr(address, instr(address, ',')), coalesce(apartment_number, '')), ',', ''
        ), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS unit,
    v.sale_date::DATE AS sale_day,
    v.sale_price
FROM sale_cells
JOIN sale_values AS v USING (origin, row_id)
WHERE v.borough IS NOT NULL AND v.block IS NOT NULL AND v.lot IS NOT NULL AND v.sale_date IS NOT NULL
