SELECT * EXCLUDE (line_id, trans_ts) FROM csv_bronze
