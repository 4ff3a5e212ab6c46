SELECT trans_date, merchant, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt), 0) AS total_amount
FROM merged
GROUP BY ALL
