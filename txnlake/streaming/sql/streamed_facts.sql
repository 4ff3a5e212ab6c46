-- What the continuous merge adds, without the surrogate keys, which depend on batch boundaries.
SELECT trans_num, date_key, trans_ts, trans_hour, amt, lat, long, merch_lat, merch_long, is_fraud, cc_num, merchant
FROM streamed
