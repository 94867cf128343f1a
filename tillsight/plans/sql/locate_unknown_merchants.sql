WITH outlets AS (SELECT merchant_id, city_id AS city, count(*) AS n FROM purchases WHERE city_id <> -1 GROUP BY ALL)
SELECT merchant_id, coalesce(sum(n), 0)::BIGINT AS located_transactions,
    first(city ORDER BY n DESC, city) AS likely_city, max(n) / sum(n) AS support
FROM best_merchants LEFT JOIN outlets USING (merchant_id)
WHERE merchant_id IS NOT NULL AND coalesce(city_id, -1) = -1
GROUP BY merchant_id
