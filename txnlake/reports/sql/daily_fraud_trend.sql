WITH calendar AS (
    SELECT unnest(generate_series(min(trans_date), max(trans_date), INTERVAL 1 DAY))::DATE AS trans_date FROM merged
),
days AS (
    SELECT trans_date, count(origin) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
           coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM calendar LEFT JOIN merged USING (trans_date)
    GROUP BY ALL
)
SELECT *, sum(fraud_txns) OVER week / nullif(sum(txn_count) OVER week, 0) AS fraud_rate_7d,
       sum(fraud_amount) OVER (ORDER BY trans_date) AS running_fraud_amount
FROM days
WINDOW week AS (ORDER BY trans_date ROWS 6 PRECEDING)
