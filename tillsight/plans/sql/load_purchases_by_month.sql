SELECT year_month AS month_sort, month, year(purchased_at)::INT AS year, month(purchased_at)::INT AS month_num,
    count(*) AS transactions, min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase,
    sum(cents) / 100 AS total_amount
FROM cleaned
GROUP BY ALL
