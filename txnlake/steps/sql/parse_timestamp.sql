SELECT row_id, trans_date_trans_time, trans_ts FROM history
