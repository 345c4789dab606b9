WITH filled AS (
    UNPIVOT (SELECT * EXCLUDE (origin, snapshot_date) FROM sale_cells WHERE origin = 'annual')
    ON COLUMNS(* EXCLUDE (row_id, source_file)) INTO NAME field VALUE raw_value
), outcomes AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL AS "\0" FROM cast_sale_columns)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field VALUE is_untyped
)
SELECT
    row_id, field, source_file, raw_value,
    CASE
        WHEN regexp_full_match(raw_value, '(?i) *[+-]?inf(inity)? *') THEN 'infinite'
        WHEN field <> 'sale_date' AND regexp_full_match(raw_value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
            THEN 'out_of_range'
        ELSE 'malformed'
    END AS reason
FROM filled
JOIN outcomes USING (row_id, field)
WHERE is_untyped
