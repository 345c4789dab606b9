-- The normalized column names of each sheet that has a header.
SELECT
    file_name, header_idx,
    [
        replace(lower(regexp_replace(cell, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')), ' ', '_')
        FOR cell IN cells
    ] AS names
FROM sheet_rows
JOIN locate_header_row USING (file_name)
WHERE row_idx = header_idx
