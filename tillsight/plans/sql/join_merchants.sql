SELECT * FROM purchases LEFT JOIN dimension USING (merchant_id)
