WITH marked AS (
    SELECT *, purchased_at >= lag(purchased_at) OVER in_order + INTERVAL 2 HOUR AS after_pause
    FROM latest_deliveries
    WHERE merchant_id IS NOT NULL AND purchased_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY merchant_id ORDER BY purchased_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY merchant_id ORDER BY purchased_at) AS session FROM marked
)
SELECT merchant_id, min(purchased_at) AS session_start, max(purchased_at) AS session_end, count(*) AS transactions,
    sum(cents) / 100 AS revenue
FROM numbered
GROUP BY merchant_id, session
