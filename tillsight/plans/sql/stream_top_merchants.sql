SELECT strftime(purchased_at, '%b %Y') AS month, d.city_id AS city, coalesce(merchant_name, merchant_id) AS merchant,
    sum(cents) / 100 AS purchase_total, count(*) AS no_of_sales
FROM latest_deliveries d LEFT JOIN best_merchants USING (merchant_id)
GROUP BY month, city, merchant
QUALIFY dense_rank() OVER (PARTITION BY month, city ORDER BY sum(cents) DESC NULLS LAST) <= 5
