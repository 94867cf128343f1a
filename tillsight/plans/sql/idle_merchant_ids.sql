SELECT merchant_id FROM merchants EXCEPT SELECT merchant_id FROM purchases
