SELECT trans_num, merchant, m.category, is_fraud FROM facts JOIN merchants m USING (merchant)
