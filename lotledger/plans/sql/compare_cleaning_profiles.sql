WITH full_values AS (
    SELECT f.* REPLACE (p.zip_code AS zip_code) FROM clean_sales_full AS f JOIN patch_by_address AS p USING (row_id)
), full_cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM full_values)
    UNPIVOT INCLUDE NULLS (in_full FOR field IN (COLUMNS(* EXCLUDE (row_id))))
), market_cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_sales_market)
    UNPIVOT INCLUDE NULLS (in_market FOR field IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    field,
    count(row_id) FILTER (in_full IS NOT DISTINCT FROM in_market) AS equal_count,
    count(row_id) FILTER (in_full IS NULL AND in_market IS NOT NULL) AS null_in_full,
    count(row_id) FILTER (in_full IS NOT NULL AND in_market IS NULL) AS null_in_market,
    count(row_id) FILTER (in_full <> in_market) AS different_count
FROM field_positions
LEFT JOIN (SELECT * FROM full_cells JOIN market_cells USING (row_id, field)) USING (field)
WHERE field <> 'easement'
GROUP BY field
