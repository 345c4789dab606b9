-- The 21 fields of a sale and their positions in a sheet.
SELECT field, (place - 1)::INTEGER AS position
FROM unnest([
    'borough', 'neighborhood', 'building_class_category', 'tax_class_as_of_final_roll', 'block', 'lot', 'easement',
    'building_class_as_of_final_roll', 'address', 'apartment_number', 'zip_code', 'residential_units',
    'commercial_units', 'total_units', 'land_square_feet', 'gross_square_feet', 'year_built',
    'tax_class_at_time_of_sale', 'building_class_at_time_of_sale', 'sale_price', 'sale_date'
]) WITH ORDINALITY AS fields(field, place)
