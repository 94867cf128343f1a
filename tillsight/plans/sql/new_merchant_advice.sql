SELECT
    (SELECT merchant_city FROM sales WHERE merchant_city <> -1
        GROUP BY merchant_city ORDER BY count(*) DESC, merchant_city LIMIT 1) AS merchant_city,
    (SELECT category FROM cleaned WHERE category <> 'Unknown category'
        GROUP BY category ORDER BY sum(cents) DESC NULLS LAST, category LIMIT 1) AS category,
    (SELECT month FROM cleaned WHERE month IS NOT NULL
        GROUP BY month, year_month ORDER BY sum(cents) DESC NULLS LAST, year_month LIMIT 1) AS peak_month,
    (SELECT hour FROM cleaned WHERE hour IS NOT NULL GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1) AS peak_hour,
    (SELECT coalesce(max(installments), 1) FROM scored WHERE installments >= 2 AND margin > 0) AS max_installments
