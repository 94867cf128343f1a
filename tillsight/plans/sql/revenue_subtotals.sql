SELECT
    coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(year_month) = 0 THEN 'year_month' END,
        CASE WHEN grouping(state_id) = 0 THEN 'state_id' END,
        CASE WHEN grouping(product) = 0 THEN 'category' END
    ), ''), 'total') AS grouped_by,
    year_month, state_id, product AS category, count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
    sum(cents) / 100 AS revenue
FROM cleaned
GROUP BY CUBE (year_month, state_id, product)
HAVING count(*) > 0
