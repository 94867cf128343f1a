WITH located AS (SELECT merchant_city, product FROM sales WHERE merchant_city IS NOT NULL),
cells AS (
    SELECT merchant_city, product, coalesce(observed, 0) AS observed,
        in_city * in_category / (SELECT count(*) FROM located) AS expected
    FROM (SELECT merchant_city, count(*) AS in_city FROM located GROUP BY ALL)
    JOIN (SELECT product, count(*) AS in_category FROM located GROUP BY ALL) ON true
    LEFT JOIN (SELECT *, count(*) AS observed FROM located GROUP BY ALL) USING (merchant_city, product)
),
totals AS (
    SELECT coalesce(sum(observed), 0)::BIGINT AS transactions, count(DISTINCT merchant_city) AS cities,
        count(DISTINCT product) AS categories,
        CASE WHEN least(cities, categories) > 1 THEN fsum(pow(observed - expected, 2) / expected) END AS chi_square
    FROM cells
)
SELECT *, CASE WHEN chi_square IS NOT NULL THEN (cities - 1) * (categories - 1) END AS degrees_of_freedom,
    sqrt(chi_square / (transactions * (least(cities, categories) - 1))) AS cramers_v
FROM totals
