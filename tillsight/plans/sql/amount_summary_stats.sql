SELECT count(purchase_amount) AS count, avg(purchase_amount) AS mean, stddev_samp(purchase_amount) AS stddev,
    min(purchase_amount) AS min, max(purchase_amount) AS max
FROM purchases
