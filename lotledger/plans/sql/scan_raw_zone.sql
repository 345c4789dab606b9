WITH named AS (
    SELECT path, content, regexp_extract(path, '[^/]*$') AS file_name, regexp_extract(file_name, '\.[^.]*$') AS suffix
    FROM workbook_files
)
SELECT
    path, file_name,
    left(file_name, length(file_name) - length(suffix)) AS stem,
    suffix,
    octet_length(content) AS size_bytes,
    CASE
        WHEN path <> 'raw/' || file_name THEN 'elsewhere'
        WHEN suffix IN ('.xls', '.xlsx') THEN 'accepted'
        ELSE 'unsupported'
    END AS verdict,
    nullif(min(path) OVER (PARTITION BY content), path) AS copy_of
FROM named
