SELECT
    count(*) AS purchase_rows,
    (SELECT count(*) FROM merchants) AS merchant_rows,
    (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)) AS distinct_keys,
    (SELECT count(*) - count(DISTINCT [merchant_id]) FROM merchants) AS duplicates,
    (SELECT count(*) FROM merchants WHERE merchant_name IS NULL) AS null_names,
    (SELECT count(*) FROM (SELECT merchant_id FROM purchases EXCEPT SELECT merchant_id FROM merchants)) AS orphan_ids,
    (SELECT count(*) FROM (SELECT merchant_id FROM merchants EXCEPT SELECT merchant_id FROM purchases)) AS idle_ids,
    min(purchase_date) AS earliest,
    max(purchase_date) AS latest,
    count(*) FILTER (purchased_at IS NULL) AS undated,
    coalesce(string_agg(DISTINCT month, ',' ORDER BY month), '') AS month_labels,
    count(*) FILTER (purchase_amount < 0) AS negative_amounts,
    count(*) FILTER (purchase_amount = 0) AS zero_amounts
FROM cleaned
