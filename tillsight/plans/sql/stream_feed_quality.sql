SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (merchant_id IS NULL) AS missing_merchants,
    count(*) FILTER (category IS NULL) AS missing_categories,
    count(*) FILTER (coalesce(purchase_amount, 0) <= 0) AS odd_amounts,
    count(*) FILTER (installments = 999) AS error_codes,
    count(*) FILTER (purchased_at IS NULL) AS undated,
    count(*) FILTER (received_at > purchased_at + INTERVAL 24 HOUR) AS late
FROM deliveries
GROUP BY ALL
