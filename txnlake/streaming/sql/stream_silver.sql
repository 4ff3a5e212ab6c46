SELECT arrival_id,
       trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city, state, zip,
       lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud,
       event_enqueued_ts, trans_ts, trans_hour, trans_date, full_name
FROM first_live
