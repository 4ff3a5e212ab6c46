WITH months AS (
    SELECT date_trunc('month', trans_ts) AS start, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
           coalesce(sum(amt), 0) AS total_amount, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount,
           count(DISTINCT cc_num) AS active_cards, count(DISTINCT cc_num) FILTER (is_fraud = 1) AS defrauded_cards,
           fraud_txns / txn_count AS fraud_rate
    FROM merged
    GROUP BY start
)
SELECT strftime(this.start, '%Y-%m') AS trans_month, this.* EXCLUDE (start),
       this.fraud_rate / nullif(before.fraud_rate, 0) AS fraud_rate_ratio
FROM months this LEFT JOIN months before ON before.start + INTERVAL 1 MONTH = this.start
