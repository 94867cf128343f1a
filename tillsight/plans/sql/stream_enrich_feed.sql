SELECT record_id, received_at, merchant_id, purchased_at AS purchase_time,
    strftime(purchased_at, '%Y-%m') AS month_sort, hour(purchased_at)::INT AS hour, purchase_amount,
    product AS category, coalesce(merchant_name, merchant_id) AS merchant, m.city_id AS merchant_city
FROM deliveries LEFT JOIN best_merchants m USING (merchant_id)
