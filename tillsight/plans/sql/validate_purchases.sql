SELECT merchant_id, purchase_date, purchase_amount, category, city_id, state_id, installments,
    merchant_category_id, subsector_id,
    concat_ws(',',
        CASE WHEN merchant_id IS NULL THEN 'missing_merchant' END,
        CASE WHEN merchant_id IS NOT NULL AND listed IS NULL THEN 'unknown_merchant' END,
        CASE WHEN purchased_at IS NULL THEN 'bad_date' END,
        CASE WHEN purchase_amount IS NULL THEN 'missing_amount' END,
        CASE WHEN purchase_amount < 0 THEN 'negative_amount' END,
        CASE WHEN purchase_amount = 0 THEN 'zero_amount' END,
        CASE WHEN category IS NULL THEN 'missing_category' END,
        CASE WHEN installments IS NULL OR installments NOT BETWEEN 0 AND 12 THEN 'bad_installments' END
    ) AS issues
FROM cleaned LEFT JOIN (SELECT DISTINCT merchant_id, true AS listed FROM merchants) USING (merchant_id)
WHERE issues <> ''
