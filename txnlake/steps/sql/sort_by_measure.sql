SELECT m.category, count(*) AS fraud_txns, (rank() OVER (ORDER BY count(*) DESC))::INT AS fraud_rank
FROM facts JOIN merchants m USING (merchant)
WHERE is_fraud = 1
GROUP BY m.category
