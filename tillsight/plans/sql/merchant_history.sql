WITH states AS (
    SELECT *, [merchant_name, city_id::VARCHAR, most_recent_sales_range] AS state
    FROM (SELECT * FROM best_merchants UNION ALL BY NAME SELECT * FROM merchant_updates)
    WHERE merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id, effective_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY merchant_id ORDER BY effective_at NULLS FIRST)
)
SELECT merchant_id, (row_number() OVER in_order)::INT AS version, merchant_name, city_id, most_recent_sales_range,
    effective_at AS valid_from, lead(effective_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY effective_at NULLS FIRST)
