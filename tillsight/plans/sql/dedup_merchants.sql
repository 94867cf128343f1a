SELECT * FROM best_merchants
