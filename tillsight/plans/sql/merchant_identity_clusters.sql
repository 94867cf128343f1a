WITH RECURSIVE links AS (
    SELECT DISTINCT a.merchant_id AS source, b.merchant_id AS target
    FROM merchants a JOIN merchants b USING (merchant_name)
    WHERE merchant_name <> '' AND a.merchant_id <> b.merchant_id
),
reached(merchant_id, other) AS (
    SELECT merchant_id, merchant_id FROM merchants WHERE merchant_id IS NOT NULL
    UNION
    SELECT merchant_id, target FROM reached JOIN links ON other = source
)
SELECT merchant_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY ALL
