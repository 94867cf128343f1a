SELECT merchant, merchant_city, count(*) AS total_transactions FROM sales GROUP BY ALL
