-- Sales as text, with missing cells null.
SELECT
    origin, row_id, source_file, snapshot_date,
    CASE WHEN NOT list_contains((FROM missing_tokens), COLUMNS(* EXCLUDE (origin, row_id, source_file, snapshot_date)))
        THEN COLUMNS(* EXCLUDE (origin, row_id, source_file, snapshot_date)) END AS "\0"
FROM sale_texts
