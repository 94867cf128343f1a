SELECT 'purchases' AS table_name, 'merchant_id' AS column_name, count(*) AS distinct_count
FROM (SELECT DISTINCT merchant_id FROM purchases)
UNION ALL SELECT 'purchases', 'city_id', count(*) FROM (SELECT DISTINCT city_id FROM purchases)
UNION ALL SELECT 'purchases', 'state_id', count(*) FROM (SELECT DISTINCT state_id FROM purchases)
UNION ALL SELECT 'purchases', 'category', count(*) FROM (SELECT DISTINCT category FROM purchases)
UNION ALL SELECT 'merchants', 'merchant_id', count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)
