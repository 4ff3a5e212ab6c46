SELECT * FROM card_history WHERE amt > 0
