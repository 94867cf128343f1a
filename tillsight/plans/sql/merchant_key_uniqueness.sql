SELECT count(*) AS total_rows, count(DISTINCT [merchant_id]) AS distinct_keys, total_rows - distinct_keys AS duplicates
FROM merchants
