WITH favourites AS (
    SELECT cc_num, category AS top_category FROM facts WHERE category IS NOT NULL GROUP BY cc_num, category
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY count(*) DESC, category) = 1
)
SELECT cc_num, count(*) AS txn_count, sum(amt) AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount, count(DISTINCT merchant) AS merchant_count,
       min(trans_ts) AS first_ts, max(trans_ts) AS last_ts, count(DISTINCT trans_date) AS active_days,
       top_category, rank() OVER (ORDER BY count(*) DESC) AS activity_rank
FROM facts LEFT JOIN favourites USING (cc_num)
GROUP BY cc_num, top_category
