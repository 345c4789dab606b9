SELECT
    file_name, position,
    field AS expected,
    names[position + 1] AS found,
    CASE
        WHEN found IS NULL THEN 'lost'
        WHEN expected IS NULL THEN 'added'
        WHEN found IN (SELECT field FROM field_positions) THEN 'moved'
        ELSE 'renamed'
    END AS drift
FROM (SELECT *, unnest(range(greatest(21, len(names))))::INTEGER AS position FROM sheet_headers)
LEFT JOIN field_positions USING (position)
WHERE expected IS DISTINCT FROM found
