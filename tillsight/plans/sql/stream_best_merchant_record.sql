SELECT b.merchant_id, merchant_name, city_id, state_id, most_recent_sales_range, records
FROM best_merchants b
JOIN (SELECT merchant_id, count(*) AS records FROM merchants GROUP BY ALL) c
    ON b.merchant_id IS NOT DISTINCT FROM c.merchant_id
