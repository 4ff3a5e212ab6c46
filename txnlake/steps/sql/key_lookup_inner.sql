SELECT arrival_id, merchant, merchant_key FROM live JOIN merchants USING (merchant)
