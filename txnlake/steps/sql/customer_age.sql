SELECT row_id, birth_date AS dob, trans_date, customer_age FROM history
