WITH days AS (
    SELECT city_id, purchased_at::DATE AS purchase_day, count(*) AS transactions
    FROM cleaned
    WHERE purchased_at IS NOT NULL AND city_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, min(purchase_day) OVER (PARTITION BY city_id) AS first_day,
        (SELECT coalesce(sum(earlier.transactions), 0) FROM days earlier
            WHERE earlier.city_id = days.city_id
                AND days.purchase_day - earlier.purchase_day BETWEEN 1 AND 28) AS recent
    FROM days
)
SELECT city_id, purchase_day, transactions, recent / 28 AS baseline, transactions / nullif(baseline, 0) AS lift
FROM compared
WHERE purchase_day - first_day >= 28 AND transactions >= 5 AND 28 * transactions >= 3 * recent
