SELECT *
FROM (VALUES
    ('full', 'read', (SELECT count(*) FROM sales_raw), 21),
    ('full', 'drop_blank', (SELECT count(*) FROM clean_sales_full), 21),
    ('full', 'drop_easement', (SELECT count(*) FROM clean_sales_full), 20),
    ('market', 'read', (SELECT count(*) FROM sales_raw), 21),
    ('market', 'drop_easement', (SELECT count(*) FROM sales_raw), 20),
    ('market', 'price_floor', (SELECT count(*) FROM clean_sales_market), 20),
    ('market', 'export', (SELECT count(*) FROM dated_sales), 21)
) AS steps(profile, step, row_count, column_count)
