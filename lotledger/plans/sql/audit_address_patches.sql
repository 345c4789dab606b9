WITH spellings AS (
    SELECT DISTINCT
        address,
        translate(
            trim(regexp_replace(address, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS loose
    FROM (SELECT address FROM sales_raw UNION ALL SELECT address FROM address_rules)
    WHERE NOT list_contains((FROM missing_tokens), address)
), sold AS (
    SELECT loose, address, v.year_built, v.zip_code
    FROM sale_cells
    JOIN sale_values AS v USING (origin, row_id)
    JOIN spellings USING (address)
    WHERE origin = 'annual'
)
SELECT
    r.address,
    count(*) FILTER (s.address = r.address) AS matched_sales,
    count(*) FILTER (
        s.address = r.address AND (
            coalesce(r.year_built, s.year_built) IS DISTINCT FROM s.year_built
            OR coalesce(r.zip_code, s.zip_code) IS DISTINCT FROM s.zip_code
        )
    ) AS changed_sales,
    count(*) FILTER (s.address <> r.address) AS near_misses
FROM address_rules AS r
LEFT JOIN spellings USING (address)
LEFT JOIN sold AS s USING (loose)
GROUP BY r.address
