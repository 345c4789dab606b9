-- The canonical label of every spelling of a building category, with and without its leading spaces.
WITH spellings AS (
    SELECT DISTINCT unnest([building_class_category, ltrim(building_class_category, ' ')]) AS spelling FROM sale_texts
), tidied AS (
    SELECT spelling, replace(regexp_replace(spelling, '[\s\pZ\x0b\x1c-\x1f\x85]+$', ''), '  ', ' ') AS tidy
    FROM spellings
)
SELECT
    spelling,
    CASE tidy
        WHEN '01 ONE FAMILY DWELLINGS' THEN '01 ONE FAMILY HOMES'
        WHEN '02 TWO FAMILY DWELLINGS' THEN '02 TWO FAMILY HOMES'
        WHEN '03 THREE FAMILY DWELLINGS' THEN '03 THREE FAMILY HOMES'
        WHEN '17 CONDOPS' THEN '17 CONDO COOPS'
        WHEN '18 TAX CLASS 3 - UNTILITY PROPERTIES' THEN '18 TAX CLASS 3 - UTILITY PROPERTIES'
        ELSE tidy
    END AS category
FROM tidied
