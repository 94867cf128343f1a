SELECT merchant_city, count(DISTINCT merchant) AS total_merchants, count(*) AS total_transactions
FROM sales
WHERE merchant_city <> -1
GROUP BY ALL
ORDER BY total_transactions DESC, merchant_city
LIMIT 5
