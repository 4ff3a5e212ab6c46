SELECT trans_num, trans_ts, amt, is_fraud, c.cc_num, gender, job, city, state, m.merchant, category, trans_date, day_of_week
FROM gold
LEFT JOIN customers c USING (customer_key)
LEFT JOIN merchants m USING (merchant_key)
LEFT JOIN dates USING (date_key)
