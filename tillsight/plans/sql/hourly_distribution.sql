WITH hours AS (
    SELECT hour, count(*) AS transactions, sum(cents) / 100 AS total_revenue, sum(count(*)) OVER () AS total
    FROM cleaned
    GROUP BY hour
)
SELECT hour, transactions, total_revenue, ((20000 * transactions + total) // (2 * total)) / 100 AS pct_of_total
FROM hours
