SELECT trans_num, origin, coalesce(strftime(trans_ts, '%Y-%m'), 'unknown') AS trans_month, trans_ts,
       cc_num, full_name, street, city, merchant, category, amt
FROM merged
WHERE is_fraud = 1
