WITH names AS (
    SELECT DISTINCT merchant_name AS name, trim(regexp_replace(
        translate(merchant_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
    ), ' ') AS plain
    FROM merchants
    WHERE plain <> ''
),
places AS (SELECT *, unnest(range(1, length(plain) + 1)) AS place FROM names),
shortened AS (SELECT *, substr(plain, 1, place - 1) || substr(plain, place + 1) AS rest FROM places),
pairs AS (
    SELECT a.name AS one, b.name AS other, 0 AS distance FROM names a JOIN names b USING (plain) WHERE a.name <> b.name
    UNION ALL
    SELECT a.name, b.name, 1 FROM shortened a JOIN shortened b USING (place, rest) WHERE a.plain <> b.plain
    UNION ALL
    SELECT a.name, b.name, 1 FROM shortened a JOIN names b ON a.rest = b.plain
)
SELECT DISTINCT least(one, other) AS name_a, greatest(one, other) AS name_b, distance FROM pairs
