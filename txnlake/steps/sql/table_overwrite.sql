SELECT * FROM card_history
