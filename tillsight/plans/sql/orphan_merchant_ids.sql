SELECT merchant_id FROM purchases EXCEPT SELECT merchant_id FROM merchants
