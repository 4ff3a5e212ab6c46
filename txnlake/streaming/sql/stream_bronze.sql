SELECT * EXCLUDE (trans_ts) FROM message_bronze
