SELECT
    file_name,
    count(m.skip_rows) AS listings,
    min(m.skip_rows) AS skip_rows,
    header_idx,
    CASE
        WHEN listings = 0 THEN 'unlisted'
        WHEN listings > 1 THEN 'repeated'
        WHEN header_idx IS NULL THEN 'no_header'
        WHEN min(m.skip_rows) < header_idx THEN 'skips_too_few'
        WHEN min(m.skip_rows) > header_idx THEN 'skips_too_many'
        ELSE 'ok'
    END AS verdict
FROM locate_header_row
LEFT JOIN layout_manifest AS m USING (file_name)
GROUP BY file_name, header_idx
