WITH competitors AS (
    SELECT category, merchant_city, merchant, count(*) AS n
    FROM sales
    WHERE merchant_city <> -1 AND category <> 'Unknown category'
    GROUP BY ALL
)
SELECT category, merchant_city, sum(n)::BIGINT AS transactions, count(*) AS merchants,
    sum(n) / count(*) AS transactions_per_merchant, median(n) AS median_transactions,
    dense_rank() OVER (PARTITION BY category ORDER BY sum(n) / count(*) DESC)::INT AS city_rank
FROM competitors
GROUP BY category, merchant_city
