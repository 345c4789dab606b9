SELECT
    row_id,
    if(r.year_built IS NULL, v.year_built, TRY_CAST(r.year_built AS SMALLINT)) AS year_built,
    if(r.zip_code IS NULL, v.zip_code, TRY_CAST(r.zip_code AS SMALLINT)) AS zip_code,
    r.address IS NOT NULL AS patched
FROM sale_cells AS c
JOIN sale_values AS v USING (origin, row_id)
LEFT JOIN address_rules AS r ON r.address = c.address
WHERE origin = 'annual'
