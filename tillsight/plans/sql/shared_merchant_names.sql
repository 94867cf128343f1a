WITH ids AS (
    SELECT merchant, merchant_id, count(*) AS n, sum(cents) AS cents FROM sales WHERE merchant IS NOT NULL GROUP BY ALL
)
SELECT merchant, count(*) AS merchant_ids, sum(n)::BIGINT AS transactions, sum(cents) / 100 AS total_amount,
    first(merchant_id ORDER BY n DESC, merchant_id) AS top_merchant_id, max(n) AS top_transactions
FROM ids
GROUP BY merchant
HAVING count(*) > 1
