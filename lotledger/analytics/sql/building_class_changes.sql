SELECT
    borough,
    left(building_class_at_time_of_sale, 1) AS class_at_sale,
    left(building_class_as_of_final_roll, 1) AS class_on_roll,
    count(*) AS sale_count,
    count(DISTINCT (block, lot)) AS lot_count,
    count(*) / sum(count(*)) OVER (PARTITION BY borough, class_at_sale) AS share
FROM lot_sales
WHERE class_at_sale IS NOT NULL AND class_on_roll IS NOT NULL
GROUP BY borough, class_at_sale, class_on_roll
