SELECT * EXCLUDE (origin) FROM sale_values WHERE origin = 'annual'
