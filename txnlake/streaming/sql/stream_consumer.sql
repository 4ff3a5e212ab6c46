SELECT * EXCLUDE (message_id, trans_ts), trans_ts, hour(trans_ts)::INT AS trans_hour, trans_ts::DATE AS trans_date,
       concat_ws(' ', first, last) AS full_name
FROM message_silver
