SELECT name AS field_name, value_type AS json_type, count(*) AS message_count,
       min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen,
       name IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM card_history)) AS in_schema
FROM message_entries
GROUP BY name, value_type
