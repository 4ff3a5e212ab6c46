SELECT * EXCLUDE (origin, cc_num, merchant) FROM gold WHERE origin = 'batch'
