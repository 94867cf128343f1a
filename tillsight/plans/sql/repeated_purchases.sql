WITH numbered AS (SELECT merchant_id, cents, row_number() OVER (PARTITION BY cleaned) AS copy FROM cleaned)
SELECT merchant_id, count(*) FILTER (copy = 2) AS repeated_purchases, count(*) AS surplus_rows,
    sum(cents) / 100 AS surplus_amount, max(copy) AS most_copies
FROM numbered
WHERE copy > 1
GROUP BY merchant_id
