SELECT merchant, s.category, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant) AS txn_share, m.category AS dimension_category,
       if(s.category IS NOT DISTINCT FROM m.category, 0, fraud_txns) AS misfiled_frauds
FROM silver s JOIN merchants m USING (merchant)
GROUP BY merchant, s.category, m.category
QUALIFY count(*) OVER (PARTITION BY merchant) > 1
