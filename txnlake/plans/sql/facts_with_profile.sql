SELECT trans_num, f.cc_num, trans_ts, amt, is_fraud, valid_from, version_no, v.state, v.job
FROM merged f
LEFT JOIN versions v ON f.cc_num = v.cc_num AND trans_ts >= valid_from AND (is_current OR trans_ts < valid_to)
