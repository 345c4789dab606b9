SELECT
    row_id,
    split_part(c.address, ',', 1) AS address,
    replace(if(contains(c.address, ','), substr(c.address, instr(c.address, ',')), c.apartment_number), ',', '')
        AS apartment_number,
    coalesce(contains(c.address, ','), false) AS was_split
FROM sale_cells AS c
WHERE origin = 'annual'
