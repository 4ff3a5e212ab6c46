SELECT row_id, first, last, full_name FROM history
