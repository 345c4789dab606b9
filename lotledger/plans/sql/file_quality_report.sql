WITH contents AS (
    SELECT
        row_id, source_file,
        list_value(*COLUMNS(* EXCLUDE (origin, row_id, source_file, snapshot_date))) AS cells,
        row_id IN (SELECT row_id FROM quarantine_bad_cells) AS is_malformed
    FROM sale_cells
    WHERE origin = 'annual'
), main_years AS (
    SELECT source_file, year(sale_date)::INTEGER AS main_year
    FROM contents
    JOIN cast_sale_columns USING (row_id)
    WHERE sale_date IS NOT NULL
    GROUP BY source_file, main_year
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, main_year) = 1
)
SELECT
    source_file,
    count(*) AS row_count,
    count(*) FILTER (list_count(cells) = 0) AS blank_rows,
    count(*) FILTER (list_count(cells) > 0) - count(DISTINCT cells) FILTER (list_count(cells) > 0) AS repeated_rows,
    count(*) FILTER (is_malformed) AS malformed_rows,
    count(*) FILTER (total_units <> residential_units::INTEGER + commercial_units) AS unit_mismatches,
    count(*) FILTER (year_built > year(sale_date)) AS built_after_sale,
    main_year,
    count(*) FILTER (year(sale_date) <> main_year) AS off_year_rows
FROM contents
JOIN cast_sale_columns USING (row_id)
LEFT JOIN main_years USING (source_file)
GROUP BY source_file, main_year
