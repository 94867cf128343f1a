WITH capped AS (SELECT *, unnest(range(1, 13))::INT AS cap FROM scored WHERE purchase_amount IS NOT NULL)
SELECT product AS category, cap, count(*) FILTER (installments > cap) AS affected,
    coalesce(fsum(expected_profit) FILTER (installments <= cap), 0) AS profit_if_lost,
    fsum(CASE WHEN installments <= cap THEN expected_profit WHEN cap = 1 THEN 0.25 * purchase_amount
        ELSE purchase_amount * (0.25 - (1 - pow(0.771, cap)) * (1 - floor(cap / 2) / cap)) END) AS profit_if_shortened
FROM capped
GROUP BY product, cap
