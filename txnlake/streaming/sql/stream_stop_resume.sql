SELECT trans_num, count(*) AS bronze_rows, count(*) FILTER (event_enqueued_ts < '2024-03-20') AS bronze_rows_at_stop,
       1::BIGINT AS silver_rows
FROM message_bronze
GROUP BY trans_num
