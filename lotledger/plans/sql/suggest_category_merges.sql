WITH totals AS (
    SELECT category, left(ltrim(category, ' '), 2) AS code, sum(sale_count)::BIGINT AS sale_count
    FROM canonicalize_categories
    GROUP BY category
)
SELECT category, first(category) OVER (PARTITION BY code ORDER BY sale_count DESC, category) AS merge_into, sale_count
FROM totals
WHERE regexp_full_match(code, '[0-9]{2}')
QUALIFY category <> merge_into
