SELECT attribute, attribute_value,
       count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_txns,
       coalesce(sum(amt), 0) AS total_amount, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount,
       fraud_txns / txn_count AS fraud_rate
FROM (
    SELECT amt, is_fraud,
           unnest(['trans_hour', 'day_of_week', 'category', 'state', 'gender', 'job', 'customer_age']) AS attribute,
           unnest([trans_hour::VARCHAR, dayname(trans_ts), category, state, gender, job, customer_age::VARCHAR])
               AS attribute_value
    FROM gold JOIN customers USING (customer_key) JOIN merchants USING (merchant_key)
    WHERE origin = 'batch'
)
GROUP BY attribute, attribute_value
