SELECT *
FROM (SELECT * FROM best_merchants UNION ALL BY NAME SELECT * FROM merchant_updates)
WHERE merchant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY effective_at DESC NULLS LAST, update_id DESC) = 1
