SELECT row_id, birth_date AS dob FROM history
