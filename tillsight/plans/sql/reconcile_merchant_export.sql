WITH sides AS (
    SELECT merchant_id, to_json(m) AS old, to_json(e) AS new,
        m.merchant_id IS NOT NULL AS in_master, e.merchant_id IS NOT NULL AS in_export,
        m.city_id IS DISTINCT FROM e.city_id
            OR coalesce(m.merchant_name, merchant_id) <> coalesce(e.merchant_name, merchant_id) AS shown_otherwise,
        CASE WHEN in_master AND in_export THEN coalesce(array_to_string(
            list_filter(json_keys(old), lambda name: json_extract(old, name) <> json_extract(new, name)), ','
        ), '') END AS differing_columns
    FROM best_merchants m FULL JOIN best_exported e USING (merchant_id)
    WHERE merchant_id IS NOT NULL
)
SELECT merchant_id,
    CASE WHEN NOT in_export THEN 'master_only' WHEN NOT in_master THEN 'export_only'
        WHEN differing_columns = '' THEN 'same' ELSE 'changed' END AS status,
    differing_columns, coalesce(sold, 0) AS transactions,
    sold IS NOT NULL AND in_export AND shown_otherwise AS moves_reports
FROM sides LEFT JOIN (SELECT merchant_id, count(*) AS sold FROM purchases GROUP BY ALL) USING (merchant_id)
