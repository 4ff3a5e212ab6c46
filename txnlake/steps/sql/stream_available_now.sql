SELECT 1 AS run_no, count(*) AS rows_read FROM messages
UNION ALL SELECT 2, 0
