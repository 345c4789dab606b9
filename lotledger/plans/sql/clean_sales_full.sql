SELECT
    c.row_id,
    v.borough,
    CASE c.neighborhood
        WHEN '1021' THEN 'SOHO'
        WHEN '1026' THEN 'MIDTOWN EAST'
        WHEN '3004' THEN 'GRAVESEND'
        WHEN '3019' THEN 'PROSPECT HEIGHTS'
        ELSE c.neighborhood
    END AS neighborhood,
    l.category AS building_class_category,
    c.tax_class_as_of_final_roll, v.block, v.lot, c.building_class_as_of_final_roll,
    split_part(c.address, ',', 1) AS address,
    replace(if(contains(c.address, ','), substr(c.address, instr(c.address, ',')), c.apartment_number), ',', '')
        AS apartment_number,
    coalesce(r.zip_code::VARCHAR, c.zip_code) AS zip_code,
    v.residential_units, v.commercial_units, v.total_units, v.land_square_feet, v.gross_square_feet,
    if(r.year_built IS NULL, v.year_built, TRY_CAST(r.year_built AS SMALLINT)) AS year_built,
    v.tax_class_at_time_of_sale, c.building_class_at_time_of_sale, v.sale_price, v.sale_date
FROM (
    SELECT *, coalesce(*COLUMNS(* EXCLUDE (origin, row_id, source_file, snapshot_date))) AS any_cell FROM sale_cells
) AS c
JOIN sale_values AS v USING (origin, row_id)
LEFT JOIN address_rules AS r ON r.address = c.address
LEFT JOIN category_labels AS l ON l.spelling = c.building_class_category
WHERE origin = 'annual' AND any_cell IS NOT NULL
