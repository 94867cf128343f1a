SELECT * REPLACE (coalesce(merchant_name, merchant_id) AS merchant_name)
FROM purchases LEFT JOIN dimension USING (merchant_id)
