WITH mix AS (
    SELECT merchant_city, product, count(*) AS n, sum(count(*)) OVER (PARTITION BY merchant_city) AS total
    FROM sales
    GROUP BY merchant_city, product
)
SELECT merchant_city, product AS category, n AS transaction_count,
    CASE WHEN merchant_city IS NOT NULL THEN ((20000 * n + total) // (2 * total)) / 100 END AS pct_of_city_total
FROM mix
