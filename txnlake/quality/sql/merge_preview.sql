SELECT arrival_id, trans_num,
       CASE WHEN trans_num IS NULL THEN 'no_id'
            WHEN arrival_id > min(arrival_id) OVER (PARTITION BY trans_num) THEN 'repeat'
            WHEN row_id IS NULL THEN 'insert'
            WHEN (l.trans_date_trans_time, l.cc_num, l.merchant, l.amt, l.is_fraud)
                 IS NOT DISTINCT FROM (f.trans_date_trans_time, f.cc_num, f.merchant, f.amt, f.is_fraud) THEN 'same'
            ELSE 'conflict' END AS outcome,
       f.amt AS stored_amt
FROM live l LEFT JOIN facts f USING (trans_num)
