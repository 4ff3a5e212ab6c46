SELECT row_id, trans_ts, trans_hour FROM history
