SELECT category, count(*) AS fraud_txns, (rank() OVER (ORDER BY count(*) DESC))::INT AS fraud_rank
FROM gold JOIN merchants USING (merchant_key)
WHERE is_fraud = 1
GROUP BY category
