-- Sales as text without leading spaces, with the cells that are then missing null.
SELECT
    origin, row_id, snapshot_date,
    CASE WHEN NOT list_contains((FROM missing_tokens), ltrim(COLUMNS(* EXCLUDE (origin, row_id, snapshot_date)), ' '))
        THEN ltrim(COLUMNS(* EXCLUDE (origin, row_id, snapshot_date)), ' ') END AS "\0"
FROM (SELECT * EXCLUDE (source_file) FROM sale_texts)
