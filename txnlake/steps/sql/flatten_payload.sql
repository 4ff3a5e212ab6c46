SELECT message_id AS arrival_id, * EXCLUDE (message_id, trans_ts) FROM message_bronze
