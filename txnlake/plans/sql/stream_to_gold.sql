SELECT * EXCLUDE (origin) FROM gold
