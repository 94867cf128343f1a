SELECT merchant_id, purchased_at AS purchase_date, purchase_amount, product AS category, city_id, state_id,
    installments, merchant_category_id, subsector_id, month, year_month AS month_sort,
    year(purchased_at)::INT AS year, month(purchased_at)::INT AS month_num, hour,
    coalesce(d.merchant_name, merchant_id) AS merchant_name, d.* EXCLUDE (merchant_id, merchant_name)
FROM cleaned LEFT JOIN dimension d USING (merchant_id)
