SELECT arrival_id, merchant, merchant_key FROM live LEFT JOIN merchants USING (merchant)
