SELECT arrival_id, trans_num FROM streamed
