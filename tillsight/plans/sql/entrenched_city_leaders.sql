WITH leaders AS (
    SELECT city_id, merchant, year(purchased_at) * 12 + month(purchased_at) AS month_number,
        dense_rank() OVER (PARTITION BY city_id, month_number ORDER BY sum(cents) DESC) AS place
    FROM sales
    WHERE purchased_at IS NOT NULL AND city_id IS NOT NULL AND merchant IS NOT NULL AND cents IS NOT NULL
    GROUP BY city_id, merchant, month_number
    QUALIFY place <= 5
),
runs AS (
    SELECT *, month_number - row_number() OVER (PARTITION BY city_id, merchant ORDER BY month_number) AS run
    FROM leaders
),
lengths AS (SELECT *, count(*) OVER (PARTITION BY city_id, merchant, run) AS streak FROM runs)
SELECT city_id AS city, merchant, count(*)::INT AS months_leading, (count(*) FILTER (place = 1))::INT AS months_first,
    max(streak)::INT AS longest_streak
FROM lengths
GROUP BY ALL
