WITH cells AS (
    SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM csv_records
),
counted AS (
    SELECT position::INT AS position,
        first(field ORDER BY file_name) FILTER (line_no = 1) AS column_name,
        count(*) FILTER (line_no <> 1 AND field IS NULL) AS null_count,
        count(field) FILTER (line_no <> 1) AS filled,
        count(*) FILTER (
            line_no <> 1 AND NOT regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ) AS non_numeric,
        count(try_cast(field AS INT)) FILTER (line_no <> 1 AND regexp_full_match(field, '[+-]?[0-9]+')) AS ints,
        count(try_cast(field AS BIGINT)) FILTER (line_no <> 1 AND regexp_full_match(field, '[+-]?[0-9]+')) AS bigints
    FROM range(1, 21) positions(position) LEFT JOIN cells USING (position)
    GROUP BY ALL
)
SELECT position, column_name,
    CASE WHEN non_numeric > 0 OR filled = 0 THEN 'string' WHEN ints = filled THEN 'int'
        WHEN bigints = filled THEN 'bigint' ELSE 'double' END AS data_type,
    null_count, non_numeric
FROM counted
