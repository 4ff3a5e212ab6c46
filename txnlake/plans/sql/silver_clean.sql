SELECT trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city, state, zip,
       lat, long, city_pop, job, birth_date AS dob, trans_num, unix_time, merch_lat, merch_long, is_fraud,
       trans_ts, customer_age, trans_hour, trans_date, full_name
FROM silver
