SELECT cc_num, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt), 0) AS total_amount, min(trans_ts) AS first_ts, max(trans_ts) AS last_ts,
       last(merchant ORDER BY trans_ts, arrival_id) FILTER (trans_ts IS NOT NULL) AS last_merchant
FROM first_live
WHERE cc_num IS NOT NULL
GROUP BY ALL
