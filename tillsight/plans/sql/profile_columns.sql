SELECT 'purchases' AS table_name, column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type, null_count
FROM (DESCRIBE purchases)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM purchases) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) USING (column_name)
UNION ALL
SELECT 'merchants' AS table_name, column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type, null_count
FROM (DESCRIBE merchants)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM merchants) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) USING (column_name)
