WITH kept AS (
    SELECT file_name, row_idx, [if(list_contains(tokens, cell), NULL, cell) FOR cell IN cells] AS c
    FROM (SELECT *, (FROM missing_tokens) AS tokens FROM sheet_rows)
    JOIN layout_manifest USING (file_name)
    WHERE row_idx > skip_rows
)
SELECT
    file_name, row_idx,
    c[1] AS borough, c[2] AS neighborhood, c[3] AS building_class_category, c[4] AS tax_class_as_of_final_roll,
    c[5] AS block, c[6] AS lot, c[7] AS easement, c[8] AS building_class_as_of_final_roll, c[9] AS address,
    c[10] AS apartment_number, c[11] AS zip_code, c[12] AS residential_units, c[13] AS commercial_units,
    c[14] AS total_units, c[15] AS land_square_feet, c[16] AS gross_square_feet, c[17] AS year_built,
    c[18] AS tax_class_at_time_of_sale, c[19] AS building_class_at_time_of_sale, c[20] AS sale_price, c[21] AS sale_date
FROM kept
