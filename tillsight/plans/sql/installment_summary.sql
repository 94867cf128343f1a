SELECT CASE WHEN installments <= 1 THEN 'single' ELSE 'installment' END AS payment_type,
    count(*) AS transactions, sum(cents) / 100 AS total_revenue,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100 AS avg_ticket,
    round(fsum(cents * margin)) / 100 AS total_expected_profit,
    round(fsum(cents * margin) / count(cents)) / 100 AS avg_expected_profit
FROM scored
GROUP BY ALL
