SELECT merchant_id, purchased_at AS purchase_date, purchase_amount, product AS category, p.city_id, p.state_id,
    installments, p.merchant_category_id, p.subsector_id, month, year_month AS month_sort,
    year(purchased_at)::INT AS year, month(purchased_at)::INT AS month_num, hour,
    coalesce(e.merchant_name, merchant_id) AS merchant_name,
    e.* EXCLUDE (merchant_id, merchant_name, merchant_category_id, subsector_id, file_name, line_no)
        RENAME (city_id AS merchant_city_id, state_id AS merchant_state_id),
    file_name, line_no,
    CASE WHEN merchant_id IS NULL THEN 'no_id'
        WHEN line_no IS NOT NULL THEN 'matched'
        WHEN merchant_id <> '' AND EXISTS (
            FROM csv_malformed
            WHERE starts_with(line_text, p.merchant_id || ',')
                OR starts_with(line_text, '"' || replace(p.merchant_id, '"', '""') || '",')
        ) THEN 'quarantined'
        ELSE 'unlisted' END AS match_status
FROM cleaned p LEFT JOIN best_exported e USING (merchant_id)
