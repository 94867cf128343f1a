SELECT 'purchases' AS table_name, count(*) AS row_count FROM purchases
UNION ALL
SELECT 'merchants', count(*) FROM merchants
