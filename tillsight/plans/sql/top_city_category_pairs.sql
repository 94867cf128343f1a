SELECT city_id, category, count(*) AS count
FROM purchases
GROUP BY ALL
ORDER BY count DESC, city_id NULLS LAST, category NULLS LAST
LIMIT 30
