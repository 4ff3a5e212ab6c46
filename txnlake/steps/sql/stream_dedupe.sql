SELECT trans_num, arrival_id FROM first_live
