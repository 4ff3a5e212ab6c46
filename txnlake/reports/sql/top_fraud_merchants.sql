WITH defrauded AS (
    SELECT m.category, merchant, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
           sum(amt) FILTER (is_fraud = 1) AS fraud_amount
    FROM facts JOIN merchants m USING (merchant)
    GROUP BY ALL
    HAVING fraud_txns > 0
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY fraud_txns DESC, merchant))::INT AS merchant_rank,
       merchant, txn_count, fraud_txns, fraud_amount,
       fraud_txns / sum(fraud_txns) OVER (PARTITION BY category) AS category_share
FROM defrauded
QUALIFY merchant_rank <= 10
