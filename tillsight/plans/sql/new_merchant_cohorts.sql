WITH monthly AS (
    SELECT merchant_id, date_trunc('month', purchased_at) AS sold_in, coalesce(sum(cents), 0) AS cents
    FROM cleaned
    WHERE purchased_at IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL
),
lives AS (SELECT merchant_id, min(sold_in) AS opened, max(sold_in) AS closed FROM monthly GROUP BY ALL),
calendar AS (
    SELECT *, unnest(generate_series(opened, (SELECT max(sold_in) FROM monthly), INTERVAL 1 MONTH)) AS sold_in
    FROM lives
)
SELECT strftime(opened, '%Y-%m') AS cohort, datediff('month', opened, sold_in)::INT AS age,
    count(*) AS cohort_size, count(cents) AS active, count(*) FILTER (closed >= sold_in) AS surviving,
    coalesce(sum(cents), 0) / 100 AS total_revenue, median(cents::DOUBLE) / 100 AS median_revenue
FROM calendar LEFT JOIN monthly USING (merchant_id, sold_in)
GROUP BY opened, sold_in
