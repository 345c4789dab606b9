WITH named AS (
    SELECT
        row_id, v.borough, v.block::INT AS block, neighborhood AS written,
        regexp_replace(written, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS name,
        regexp_full_match(name, '[0-9]+') AS is_code
    FROM sales_raw
    JOIN cast_sale_columns AS v USING (row_id)
), block_names AS (
    SELECT borough, block, name
    FROM named
    WHERE NOT is_code AND NOT list_contains((FROM missing_tokens), name)
    GROUP BY borough, block, name
    QUALIFY row_number() OVER (PARTITION BY borough, block ORDER BY count(*) DESC, name) = 1
), coded AS (
    SELECT
        c.borough, c.name AS code, c.written, b.name AS nearest_name, abs(b.block - c.block) AS blocks_away,
        if(regexp_matches(f.neighborhood, '[0-9]'), NULL, f.neighborhood) AS full_name,
        if(regexp_matches(m.neighborhood, '[0-9]'), NULL, m.neighborhood) AS market_name
    FROM named AS c
    JOIN clean_sales_full AS f USING (row_id)
    LEFT JOIN clean_sales_market AS m USING (row_id)
    LEFT JOIN block_names AS b ON b.borough = c.borough AND b.block - c.block IS NOT NULL
    WHERE c.is_code
    QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY blocks_away, nearest_name) = 1
), elected AS (
    SELECT borough, code, nearest_name, count(*) AS votes, max(blocks_away) AS blocks_away
    FROM coded
    WHERE nearest_name IS NOT NULL
    GROUP BY borough, code, nearest_name
    QUALIFY row_number() OVER (PARTITION BY borough, code ORDER BY votes DESC, nearest_name) = 1
), counted AS (
    SELECT
        borough, code, count(*) AS sale_count, count(*) FILTER (written != code) AS padded_count,
        max(full_name) AS full_name, count(full_name) AS full_recoded,
        max(market_name) AS market_name, count(market_name) AS market_recoded
    FROM coded
    GROUP BY borough, code
)
SELECT counted.*, nearest_name, coalesce(votes, 0) AS votes, blocks_away
FROM counted
LEFT JOIN elected USING (borough, code)
