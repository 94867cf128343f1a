WITH scenarios AS (
    SELECT default_rate, unnest([0.15, 0.25, 0.35]::DOUBLE[]) AS gross_margin
    FROM (SELECT unnest([0.02, 0.05, 0.1, 0.229, 0.3]::DOUBLE[]) AS default_rate)
),
outcomes AS (
    SELECT default_rate, gross_margin, installments AS n, purchase_amount,
        gross_margin - CASE WHEN n <= 1 THEN 0
            ELSE (1 - pow(1 - default_rate, n)) * (1 - floor(n / 2) / n) END AS margin
    FROM scenarios LEFT JOIN purchases ON purchase_amount IS NOT NULL AND installments <> 999
)
SELECT default_rate, gross_margin,
    coalesce(fsum(purchase_amount * margin), 0) AS total_expected_profit,
    coalesce(fsum(purchase_amount * margin) FILTER (n >= 2), 0) AS plan_expected_profit,
    count(*) FILTER (margin < 0) AS losing_transactions,
    min(n) FILTER (margin < 0) AS first_losing_plan
FROM outcomes
GROUP BY ALL
