SELECT trans_date FROM dates
