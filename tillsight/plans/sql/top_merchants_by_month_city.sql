SELECT month, city_id AS city, merchant, sum(cents) / 100 AS purchase_total, count(*) AS no_of_sales
FROM sales
GROUP BY month, city_id, merchant
QUALIFY dense_rank() OVER (PARTITION BY month, city_id ORDER BY sum(cents) DESC NULLS LAST) <= 5
