SELECT grouping(trans_month, category, state, gender)::INT AS rolled_up, trans_month, category, state, gender,
       count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt), 0) AS total_amount, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount,
       count(DISTINCT cc_num) AS card_count
FROM (SELECT *, strftime(trans_ts, '%Y-%m') AS trans_month FROM facts)
GROUP BY CUBE (trans_month, category, state, gender)
HAVING txn_count > 0
