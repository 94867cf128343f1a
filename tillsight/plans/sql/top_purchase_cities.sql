SELECT city_id, count(*) AS num_transactions, sum(cents) / 100 AS total_amount
FROM cleaned
GROUP BY ALL
ORDER BY num_transactions DESC, city_id NULLS LAST
LIMIT 20
