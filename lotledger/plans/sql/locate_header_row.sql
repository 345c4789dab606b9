SELECT file_name, header_idx, sum((row_idx > header_idx)::INTEGER)::BIGINT AS rows_below
FROM (
    SELECT *, min(row_idx) FILTER (contains(cells[1], 'BOROUGH')) OVER (PARTITION BY file_name) AS header_idx
    FROM sheet_rows
)
GROUP BY file_name, header_idx
