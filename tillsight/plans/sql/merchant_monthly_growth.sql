WITH active AS (
    SELECT merchant_id, date_trunc('month', purchased_at) AS start, count(*) AS n, sum(cents) AS cents
    FROM cleaned
    WHERE merchant_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT merchant_id, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM active
    GROUP BY merchant_id
),
filled AS (
    SELECT merchant_id, start, coalesce(n, 0) AS transactions, coalesce(cents, 0) AS this_month,
        lag(coalesce(cents, 0)) OVER (PARTITION BY merchant_id ORDER BY start) AS last_month
    FROM calendar LEFT JOIN active USING (merchant_id, start)
)
SELECT merchant_id, strftime(start, '%Y-%m') AS year_month, transactions, this_month / 100 AS revenue,
    last_month / 100 AS previous_revenue,
    CASE WHEN last_month > 0 THEN (this_month - last_month) / last_month END AS growth
FROM filled
