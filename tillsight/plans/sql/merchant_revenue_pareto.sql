WITH ranked AS (
    SELECT merchant_id, sum(cents) AS own, row_number() OVER by_revenue AS position,
        sum(sum(cents)) OVER by_revenue AS so_far, sum(sum(cents)) OVER () AS total
    FROM cleaned
    WHERE merchant_id IS NOT NULL AND cents > 0
    GROUP BY merchant_id
    WINDOW by_revenue AS (ORDER BY sum(cents) DESC, merchant_id)
)
SELECT merchant_id, own / 100 AS revenue, position, so_far / total AS cumulative_share,
    CASE WHEN 100 * (so_far - own) < 80 * total THEN 'head'
        WHEN 100 * (so_far - own) < 95 * total THEN 'middle' ELSE 'tail' END AS tier
FROM ranked
