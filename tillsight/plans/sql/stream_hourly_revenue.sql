SELECT date_trunc('hour', purchased_at) AS hour_start, product AS category, count(*) AS transactions,
    sum(cents) / 100 AS revenue
FROM latest_deliveries
WHERE purchased_at IS NOT NULL
GROUP BY ALL
