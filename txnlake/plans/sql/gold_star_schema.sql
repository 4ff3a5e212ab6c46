SELECT * EXCLUDE (origin) FROM gold WHERE origin = 'batch'
