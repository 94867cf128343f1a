WITH aged AS (
    SELECT merchant_id, cents, year_month, date_diff('month', purchased_at, DATE '2024-02-01') AS age
    FROM cleaned
    WHERE purchased_at < DATE '2024-03-01'
)
SELECT merchant_id,
    coalesce(sum(cents) FILTER (age < 3), 0) / 100 / 3 AS monthly_revenue_3,
    count(*) FILTER (age < 3) / 3 AS monthly_purchases_3,
    (count(DISTINCT year_month) FILTER (age < 3))::INT AS active_months_3,
    coalesce(sum(cents) FILTER (age < 6), 0) / 100 / 6 AS monthly_revenue_6,
    count(*) FILTER (age < 6) / 6 AS monthly_purchases_6,
    (count(DISTINCT year_month) FILTER (age < 6))::INT AS active_months_6,
    coalesce(sum(cents) FILTER (age < 12), 0) / 100 / 12 AS monthly_revenue_12,
    count(*) FILTER (age < 12) / 12 AS monthly_purchases_12,
    (count(DISTINCT year_month) FILTER (age < 12))::INT AS active_months_12
FROM best_merchants LEFT JOIN aged USING (merchant_id)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
