WITH traced AS (
    SELECT trans_num, amt, is_fraud, 'batch' AS origin, file_name, line_id
    FROM csv_facts JOIN (SELECT line_id, file_name FROM card_csv_lines) USING (line_id)
    UNION ALL BY NAME
    SELECT trans_num, amt, is_fraud, 'stream' AS origin, message_id, event_enqueued_ts AS enqueued_time
    FROM message_silver ANTI JOIN csv_facts USING (trans_num)
    WHERE trans_num IS NOT NULL
)
SELECT *, (SELECT count(*) FROM csv_bronze b WHERE b.trans_num IS NOT DISTINCT FROM t.trans_num) AS csv_copies,
       (SELECT count(DISTINCT message_id) FROM message_bronze b WHERE b.trans_num = t.trans_num) AS message_copies
FROM traced t
