SELECT state_id, count(*) AS transactions, count(DISTINCT merchant_id) AS unique_merchants,
    avg(cents) / 100 AS avg_amount
FROM cleaned
GROUP BY ALL
