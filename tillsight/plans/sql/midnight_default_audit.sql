WITH dated AS (
    SELECT *, purchased_at = date_trunc('day', purchased_at) AS on_the_dot FROM cleaned WHERE hour IS NOT NULL
),
ranks_with AS (
    SELECT product, hour, dense_rank() OVER (PARTITION BY product ORDER BY sum(cents) DESC)::INT AS rank_with
    FROM dated WHERE cents IS NOT NULL GROUP BY product, hour
),
ranks_without AS (
    SELECT product, hour, dense_rank() OVER (PARTITION BY product ORDER BY sum(cents) DESC)::INT AS rank_without
    FROM dated WHERE cents IS NOT NULL AND NOT on_the_dot GROUP BY product, hour
),
counts AS (
    SELECT product, count(*) AS transactions, count(*) FILTER (on_the_dot) AS at_midnight FROM dated GROUP BY ALL
)
SELECT product AS category, transactions, at_midnight, at_midnight / transactions AS midnight_share,
    rank_with, rank_without
FROM counts
LEFT JOIN (FROM ranks_with WHERE hour = 0) USING (product)
LEFT JOIN (FROM ranks_without WHERE hour = 0) USING (product)
