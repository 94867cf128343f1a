SELECT state_id, product AS category, count(*) AS amounts,
    quantile_cont(purchase_amount, 0.25) AS p25, quantile_cont(purchase_amount, 0.5) AS p50,
    quantile_cont(purchase_amount, 0.75) AS p75, quantile_cont(purchase_amount, 0.99) AS p99
FROM cleaned
WHERE purchase_amount IS NOT NULL
GROUP BY state_id, product
