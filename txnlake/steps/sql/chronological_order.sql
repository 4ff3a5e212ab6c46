SELECT row_id, unix_time, trans_num, row_number() OVER (ORDER BY unix_time, trans_num, row_id) - 1 AS seq FROM history
