SELECT merchant_city, count(DISTINCT merchant) AS total_merchants, count(*) AS total_transactions
FROM sales
GROUP BY ALL
