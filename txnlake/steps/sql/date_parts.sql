SELECT DISTINCT trans_date, year(trans_ts)::INT AS year, month(trans_ts)::INT AS month, day(trans_ts)::INT AS day FROM live
