SELECT trans_num, is_fraud, amt FROM first_live ANTI JOIN history USING (trans_num) WHERE trans_num IS NOT NULL
