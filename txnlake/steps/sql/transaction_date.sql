SELECT row_id, trans_ts, trans_date FROM history
