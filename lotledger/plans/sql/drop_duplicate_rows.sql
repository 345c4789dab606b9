SELECT
    min(row_id) AS row_id,
    arg_min(source_file, row_id) AS source_file,
    * EXCLUDE (origin, row_id, source_file, snapshot_date),
    count(*) AS copies
FROM sale_cells
WHERE origin = 'annual'
GROUP BY ALL
