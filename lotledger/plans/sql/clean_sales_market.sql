SELECT * EXCLUDE (origin, snapshot_date) FROM market_rows WHERE origin = 'annual'
