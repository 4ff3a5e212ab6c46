SELECT message_id AS arrival_id, json_text, p.* EXCLUDE (feed, id, trans_ts)
FROM messages LEFT JOIN (SELECT * FROM parsed WHERE feed = 'json') p ON id = message_id
