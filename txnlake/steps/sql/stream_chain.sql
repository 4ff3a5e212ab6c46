SELECT 'inbox' AS table_name, count(*) AS row_count FROM messages
UNION ALL SELECT 'stream_bronze', count(*) FROM message_bronze
UNION ALL SELECT 'stream_silver', count(*) FROM message_silver
