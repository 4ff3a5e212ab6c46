SELECT DISTINCT trans_date, dayname(trans_ts) AS day_of_week FROM live
