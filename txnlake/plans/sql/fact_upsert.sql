WITH latest AS (
    SELECT * FROM live WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrival_id DESC) = 1
)
SELECT trans_num, if(row_id IS NULL, l.trans_ts, f.trans_ts) AS trans_ts,
       if(arrival_id IS NULL, f.amt, l.amt) AS amt, if(arrival_id IS NULL, f.is_fraud, l.is_fraud) AS is_fraud,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN arrival_id IS NULL THEN 'kept'
            WHEN f.amt IS DISTINCT FROM l.amt OR f.is_fraud IS DISTINCT FROM l.is_fraud THEN 'updated'
            ELSE 'kept' END AS outcome,
       f.amt AS previous_amt, f.is_fraud AS previous_is_fraud
FROM facts f FULL JOIN latest l USING (trans_num)
