WITH revenues AS (
    SELECT city_id, year_month, sum(cents) AS revenue,
        sum(cents) / sum(sum(cents)) OVER (PARTITION BY city_id, year_month) AS share,
        row_number() OVER (PARTITION BY city_id, year_month ORDER BY sum(cents) DESC) AS place
    FROM cleaned
    WHERE cents > 0 AND year_month IS NOT NULL AND merchant_id IS NOT NULL AND city_id IS NOT NULL
    GROUP BY city_id, year_month, merchant_id
)
SELECT city_id, year_month, count(*) AS merchants, sum(revenue) / 100 AS revenue, max(share) AS top_share,
    sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS hhi
FROM revenues
GROUP BY ALL
