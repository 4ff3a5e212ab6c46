SELECT message_id, body, enqueued_time FROM messages
