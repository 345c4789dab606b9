-- The 13 numeric and date fields of each sale, typed.
WITH numbers AS (
    SELECT
        origin, row_id, trim(sale_date, ' ') AS date_text,
        nullif(regexp_extract(
            COLUMNS(* EXCLUDE (origin, row_id, source_file, snapshot_date, sale_date)),
            '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ), '') AS "\0"
    FROM sale_texts
)
SELECT
    origin, row_id,
    TRY_CAST(trunc(TRY_CAST(borough AS DOUBLE)) AS TINYINT) AS borough,
    TRY_CAST(trunc(TRY_CAST(
        COLUMNS(['block', 'lot', 'zip_code', 'residential_units', 'commercial_units', 'total_units']) AS DOUBLE
    )) AS SMALLINT) AS "\0",
    TRY_CAST(trunc(TRY_CAST(COLUMNS(['land_square_feet', 'gross_square_feet']) AS DECIMAL(38, 18))) AS BIGINT) AS "\0",
    TRY_CAST(trunc(TRY_CAST(year_built AS DOUBLE)) AS SMALLINT) AS year_built,
    TRY_CAST(trunc(TRY_CAST(tax_class_at_time_of_sale AS DOUBLE)) AS TINYINT) AS tax_class_at_time_of_sale,
    CASE WHEN isfinite(TRY_CAST(sale_price AS DOUBLE)) THEN TRY_CAST(sale_price AS DOUBLE) END AS sale_price,
    CASE
        WHEN regexp_matches(date_text, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END AS sale_date
FROM numbers
