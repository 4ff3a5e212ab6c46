SELECT message_id, count(*) AS stored_rows FROM messages GROUP BY ALL
