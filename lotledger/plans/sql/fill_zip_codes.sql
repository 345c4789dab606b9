WITH winners AS (
    SELECT borough, block, zip_code, count(*) AS votes
    FROM cast_sale_columns
    WHERE zip_code > 0
    GROUP BY borough, block, zip_code
    QUALIFY row_number() OVER (PARTITION BY borough, block ORDER BY votes DESC, zip_code) = 1
)
SELECT row_id, w.zip_code, coalesce(votes, 0) AS votes
FROM cast_sale_columns AS s
LEFT JOIN winners AS w USING (borough, block)
WHERE borough IS NOT NULL AND block IS NOT NULL AND coalesce(s.zip_code, 0) <= 0
