WITH days AS (
    SELECT merchant, trans_date, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
           coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount, fraud_txns / txn_count AS fraud_rate
    FROM merged
    WHERE merchant IS NOT NULL AND trans_date IS NOT NULL
    GROUP BY merchant, trans_date
),
compared AS (
    SELECT *, (SELECT sum(fraud_txns) / sum(txn_count) FROM days earlier
               WHERE earlier.merchant = d.merchant AND d.trans_date - earlier.trans_date BETWEEN 1 AND 28) AS baseline_rate
    FROM days d
)
SELECT * FROM compared WHERE fraud_txns >= 3 AND fraud_rate > 4 * coalesce(baseline_rate, 0)
