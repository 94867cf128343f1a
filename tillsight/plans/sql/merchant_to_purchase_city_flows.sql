SELECT city_id AS purchase_city, merchant_city, count(*) AS transactions, sum(cents) / 100 AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share_of_purchase_city,
    nullif(city_id, -1) = nullif(merchant_city, -1) AS is_local
FROM sales
GROUP BY city_id, merchant_city
