SELECT (received_at::DATE - purchased_at::DATE)::INT AS delay_days, count(*) AS records,
    count(*) FILTER (first_received_at < received_at) AS redelivered,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS settled_share
FROM latest_deliveries
WHERE purchased_at IS NOT NULL
GROUP BY delay_days
