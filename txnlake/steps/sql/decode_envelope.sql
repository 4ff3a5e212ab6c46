SELECT message_id AS arrival_id, json_text, enqueued_time AS event_enqueued_ts FROM messages
