SELECT spelling AS raw_category, category, count(*) AS sale_count
FROM sale_cells
JOIN category_labels ON spelling = building_class_category
WHERE origin = 'annual'
GROUP BY ALL
