WITH payments AS (
    SELECT merchant_id, purchased_at, purchase_amount AS p, greatest(installments, 1) AS n,
        unnest(range(greatest(installments, 1))) AS k
    FROM cleaned
    WHERE purchased_at IS NOT NULL AND purchase_amount > 0 AND installments <> 999
)
SELECT merchant_id, strftime(date_trunc('month', purchased_at) + to_months(k::INT), '%Y-%m') AS year_month,
    fsum(if(k = 0, p, 0)) AS sales,
    fsum(p / n) AS due,
    fsum(p / n * if(n = 1 OR k < n // 2, 1, pow(0.771, n))) AS expected_receipts,
    fsum(p / n * (n - 1 - k)) AS outstanding
FROM payments
GROUP BY ALL
