WITH hours AS (
    SELECT city_id, product, hour, count(*) AS n
    FROM cleaned
    WHERE hour IS NOT NULL AND city_id IS NOT NULL
    GROUP BY ALL
),
starts AS (SELECT *, unnest(range(24))::INT AS open_hour FROM hours),
lengths AS (SELECT *, unnest(range(1, 25))::INT AS hours_open FROM starts),
openings AS (
    SELECT city_id, product AS category, open_hour, (open_hour + hours_open) % 24 AS close_hour, hours_open,
        (sum(n) FILTER ((hour - open_hour + 24) % 24 < hours_open))::BIGINT AS covered, sum(n)::BIGINT AS transactions
    FROM lengths
    GROUP BY ALL
)
SELECT *
FROM openings
WHERE 5 * covered >= 4 * transactions
QUALIFY row_number() OVER (PARTITION BY city_id, category ORDER BY hours_open, covered DESC, open_hour) = 1
