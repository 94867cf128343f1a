SELECT merchant_id, count(*) FILTER (installments >= 2) AS plans,
    sum(cents) FILTER (installments >= 2) / 100 AS financed,
    sum(cents) / 100 AS revenue,
    fsum(scored.expected_profit) AS expected_profit,
    fsum(purchase_amount * (0.25 - margin)) AS expected_loss,
    fsum(scored.expected_profit) / revenue AS effective_margin
FROM scored
WHERE merchant_id IS NOT NULL AND purchase_amount > 0
GROUP BY merchant_id
HAVING plans > 0
