SELECT DISTINCT trans_date, date_key FROM live
