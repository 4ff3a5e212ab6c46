SELECT date_trunc('hour', trans_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, category,
       count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt), 0) AS total_amount, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount,
       fraud_txns / txn_count AS fraud_rate
FROM first_live
WHERE trans_ts IS NOT NULL
GROUP BY window_start, category
