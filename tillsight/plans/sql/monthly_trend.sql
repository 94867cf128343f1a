SELECT year_month, count(*) AS num_transactions, sum(cents) / 100 AS total_amount FROM cleaned GROUP BY ALL
