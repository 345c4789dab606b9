-- Annual and rolling sales, cleaned by the market profile.
SELECT
    c.origin, c.snapshot_date, c.row_id,
    v.borough,
    regexp_replace(regexp_replace(c.neighborhood, '[\s\pZ\x0b\x1c-\x1f\x85]+$', ''), '^3004$', 'BATH BEACH')
        AS neighborhood,
    coalesce(l.category, '0') AS building_class_category,
    c.tax_class_as_of_final_roll, v.block, v.lot, c.building_class_as_of_final_roll,
    split_part(c.address, ',', 1) AS address,
    replace(if(contains(c.address, ','), substr(c.address, instr(c.address, ',')), c.apartment_number), ',', '')
        AS apartment_number,
    if(r.zip_code IS NULL, if(c.zip_code IS NULL, 0, v.zip_code), TRY_CAST(r.zip_code AS SMALLINT)) AS zip_code,
    if(c.residential_units IS NULL, 0, v.residential_units) AS residential_units,
    if(c.commercial_units IS NULL, 0, v.commercial_units) AS commercial_units,
    if(c.total_units IS NULL, 0, v.total_units) AS total_units,
    if(c.land_square_feet IS NULL, 0, v.land_square_feet) AS land_square_feet,
    if(c.gross_square_feet IS NULL, 0, v.gross_square_feet) AS gross_square_feet,
    if(r.year_built IS NULL, if(c.year_built IS NULL, 0, v.year_built), TRY_CAST(r.year_built AS SMALLINT))
        AS year_built,
    v.tax_class_at_time_of_sale, c.building_class_at_time_of_sale, v.sale_price, v.sale_date,
    strftime(v.sale_date, '%Y') AS year
FROM trimmed_cells AS c
JOIN sale_values AS v USING (origin, row_id)
LEFT JOIN address_rules AS r ON r.address = c.address
LEFT JOIN category_labels AS l ON l.spelling = c.building_class_category
WHERE v.sale_price >= 125000
