SELECT CASE WHEN installments > 1 THEN 'yes' ELSE 'no' END AS is_installment, count(*) AS transactions,
    sum(cents) / 100 AS total_amount, avg(cents) / 100 AS avg_amount
FROM cleaned
GROUP BY ALL
