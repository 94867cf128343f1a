WITH periods AS (
    SELECT *, lead(effective_at) OVER (PARTITION BY merchant_id ORDER BY effective_at, update_id) AS superseded_at
    FROM merchant_updates
)
SELECT p.merchant_id, purchased_at AS purchase_time, purchase_amount, update_id,
    CASE WHEN update_id IS NULL THEN p.merchant ELSE coalesce(u.merchant_name, p.merchant_id) END AS merchant,
    CASE WHEN update_id IS NULL THEN p.merchant_city ELSE u.city_id END AS merchant_city
FROM sales p LEFT JOIN periods u
    ON p.merchant_id = u.merchant_id AND purchased_at >= effective_at
    AND purchased_at < coalesce(superseded_at, 'infinity')
