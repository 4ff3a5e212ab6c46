SELECT * FROM card_history SEMI JOIN first_history USING (row_id)
