SELECT count(*) FILTER (purchase_amount < 0) AS negative_amounts, count(*) FILTER (purchase_amount = 0) AS zero_amounts
FROM purchases
