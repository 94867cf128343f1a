SELECT month, count(*) AS transactions, sum(cents) / 100 AS total_revenue,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100 AS avg_ticket
FROM cleaned
GROUP BY ALL
