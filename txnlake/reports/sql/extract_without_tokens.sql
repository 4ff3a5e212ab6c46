-- The pseudonymous extract, without the tokens, which depend on the secret.
SELECT trans_num, trans_ts, merchant, category, state,
       if(customer_age >= 0, customer_age // 10 * 10, NULL)::INT AS age_band, amt, is_fraud
FROM merged
