SELECT is_fraud, count(*) AS txn_count, avg(amt) AS avg_amount, sum(amt) AS total_amount FROM merged GROUP BY ALL
