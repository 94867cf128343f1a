SELECT installments, count(*) AS num_transactions, sum(cents) / 100 AS total_amount, avg(cents) / 100 AS avg_amount
FROM cleaned
GROUP BY ALL
