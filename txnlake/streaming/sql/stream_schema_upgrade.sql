WITH wider AS (
    SELECT message_id, bool_or(name = 'amt') AS has_amt, max(number) FILTER (name = 'amount') AS amount,
           max(text) FILTER (name = 'channel' AND value_type = 'string') AS channel,
           max(text) FILTER (name = 'device' AND value_type = 'object') AS device
    FROM message_entries
    WHERE enqueued_time >= '2024-03-20'
    GROUP BY ALL
)
SELECT message_id, if(event_enqueued_ts < '2024-03-20', 1, 2) AS schema_version, trans_num, state,
       if(NOT has_amt, amount, amt) AS amt, channel,
       if(json_type(device, '$.state') = 'VARCHAR', device ->> '$.state', NULL) AS device_state
FROM message_bronze LEFT JOIN wider USING (message_id)
