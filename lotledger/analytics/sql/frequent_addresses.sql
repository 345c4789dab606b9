SELECT borough, address, count(*) AS estimated_sales
FROM (SELECT borough, regexp_replace(address, '[\s\pZ\x0b\x1c-\x1f\x85]+$', '') AS address FROM borough_sales)
WHERE address IS NOT NULL
GROUP BY borough, address
QUALIFY count(*) >= 0.0004::DOUBLE * sum(count(*)) OVER ()
