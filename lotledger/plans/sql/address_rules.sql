-- The patch table, and the standing repairs for the addresses that it lacks.
SELECT address, year_built, zip_code FROM address_patches
UNION ALL
SELECT *
FROM (VALUES
    ('762 MARCY AVENUE, 1B', 2017, 11216),
    ('762 MARCY AVENUE, 4', 2017, 11216),
    ('9 BARTLETT AVENUE, 0', 2019, NULL)
) AS standing(address, year_built, zip_code)
WHERE address NOT IN (SELECT address FROM address_patches)
