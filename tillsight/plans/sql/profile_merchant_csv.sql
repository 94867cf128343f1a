WITH scopes AS (SELECT DISTINCT file_name AS scope FROM merchant_csv_lines UNION ALL SELECT NULL),
sold AS (SELECT merchant_id, count(*) AS transactions FROM purchases GROUP BY ALL),
records AS (
    SELECT scope, merchant_id, merchant_name, list_count(fields) + 2 - list_count(typed) AS spoilt
    FROM (SELECT *, [*COLUMNS(*)]::VARCHAR[] AS typed FROM (SELECT COLUMNS(*)::VARCHAR FROM exported)) e
    JOIN csv_records r ON r.file_name = e.file_name AND r.line_no::VARCHAR = e.line_no
    JOIN scopes ON scope IS NULL OR scope = e.file_name
),
ids AS (
    SELECT DISTINCT scope, r.merchant_id, transactions
    FROM records r LEFT JOIN sold s ON r.merchant_id IS NOT DISTINCT FROM s.merchant_id
)
SELECT s.scope AS file_name,
    (SELECT count(*) FROM merchant_csv_lines l WHERE s.scope IS NULL OR s.scope = l.file_name) AS lines,
    (SELECT count(*) FROM csv_malformed l WHERE s.scope IS NULL OR s.scope = l.file_name) AS malformed,
    r.records, r.spoilt_values, r.null_names, i.distinct_keys, r.records - i.distinct_keys AS duplicates, i.idle_ids,
    CASE WHEN s.scope IS NULL THEN (SELECT count(*) FROM sold) - i.distinct_keys + i.idle_ids END AS orphan_ids,
    i.matched_purchases
FROM scopes s,
    (
        SELECT count(*) AS records, coalesce(sum(spoilt), 0)::BIGINT AS spoilt_values,
            count(*) - count(merchant_name) AS null_names
        FROM records WHERE scope IS NOT DISTINCT FROM s.scope
    ) r,
    (
        SELECT count(*) AS distinct_keys, count(*) - count(transactions) AS idle_ids,
            coalesce(sum(transactions) FILTER (merchant_id IS NOT NULL), 0)::BIGINT AS matched_purchases
        FROM ids WHERE scope IS NOT DISTINCT FROM s.scope
    ) i
