SELECT product AS product_category, printf('%02d00', cleaned.hour) AS hour
FROM cleaned
GROUP BY product, cleaned.hour
QUALIFY dense_rank() OVER (PARTITION BY product ORDER BY sum(cents) DESC NULLS LAST) <= 3
