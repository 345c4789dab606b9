WITH market AS (
    SELECT c.neighborhood, coalesce(c.building_class_category, '0') AS spelling, m.building_class_category AS category
    FROM trimmed_cells AS c
    JOIN market_rows AS m USING (origin, row_id)
    WHERE origin = 'annual'
)
SELECT
    'full' AS profile,
    'building_class_category' AS field,
    count(DISTINCT raw_category) AS distinct_before,
    count(DISTINCT category) AS distinct_after
FROM canonicalize_categories
UNION ALL
SELECT
    'market', 'neighborhood',
    count(DISTINCT neighborhood), count(DISTINCT regexp_replace(neighborhood, '[\s\pZ\x0b\x1c-\x1f\x85]+$', ''))
FROM market
UNION ALL
SELECT 'market', 'building_class_category', count(DISTINCT spelling), count(DISTINCT category) FROM market
