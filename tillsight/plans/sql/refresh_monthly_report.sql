SELECT strftime(purchased_at, '%Y-%m') AS year_month, city_id, count(*) AS transactions,
    sum(cents) / 100 AS total_revenue,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100 AS avg_ticket
FROM (
    SELECT purchased_at, city_id, cents FROM cleaned
    UNION ALL
    SELECT purchased_at, city_id, cents FROM latest_deliveries
)
GROUP BY ALL
