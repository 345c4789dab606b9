WITH counts AS (
    SELECT 'raw' AS stage, count(*) AS total, count(COLUMNS(* EXCLUDE (origin, row_id, snapshot_date))) AS "\0"
    FROM trimmed_cells
    WHERE origin = 'annual'
    UNION ALL BY NAME
    SELECT 'market' AS stage, count(*) AS total, count(COLUMNS(* EXCLUDE (row_id))) AS "\0" FROM clean_sales_market
)
SELECT
    stage, field,
    CASE WHEN field = 'year' THEN 20 WHEN stage = 'market' AND position > 6 THEN position - 1 ELSE position END
        AS position,
    CASE
        WHEN stage = 'raw' THEN 'string'
        WHEN field IN ('borough', 'tax_class_at_time_of_sale') THEN 'tinyint'
        WHEN field IN ('block', 'lot', 'zip_code', 'year_built') OR field LIKE '%units' THEN 'smallint'
        WHEN field LIKE '%square_feet' THEN 'bigint'
        WHEN field = 'sale_price' THEN 'double'
        WHEN field = 'sale_date' THEN 'timestamp_ntz'
        ELSE 'string'
    END AS data_type,
    non_null_count,
    total - non_null_count AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, total)) INTO NAME field VALUE non_null_count)
LEFT JOIN field_positions USING (field)
