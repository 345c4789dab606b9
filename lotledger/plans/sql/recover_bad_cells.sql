WITH candidates AS (
    SELECT
        row_id, field, raw_value,
        concat(
            if(field = 'zip_code', regexp_extract(raw_value, '^\s*(\d{5})-\d{4}\s*$', 1), ''),
            if(field = 'year_built', regexp_extract(raw_value, '(?i)^\s*c(?:a|irca)?\.? ?(\d{4})\s*$', 1), ''),
            replace(regexp_extract(raw_value, '^\s*\$? *((\d{1,3}(,\d{3})+|\d+)(\.\d+)?)\s*$', 1), ',', '')
        ) AS proposed_value
    FROM quarantine_bad_cells
    WHERE field != 'sale_date'
)
SELECT *
FROM candidates
WHERE CASE
    WHEN field = 'sale_price' THEN isfinite(TRY_CAST(proposed_value AS DOUBLE))
    WHEN field LIKE '%feet' THEN TRY_CAST(split_part(proposed_value, '.', 1) AS BIGINT) IS NOT NULL
    WHEN field IN ('borough', 'tax_class_at_time_of_sale')
        THEN TRY_CAST(split_part(proposed_value, '.', 1) AS TINYINT) IS NOT NULL
    ELSE TRY_CAST(split_part(proposed_value, '.', 1) AS SMALLINT) IS NOT NULL
END
