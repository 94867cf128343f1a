SELECT merchant_id, purchase_date, purchase_amount, category, city_id, state_id, installments,
    merchant_category_id, subsector_id, cumulative_default, expected_profit
FROM scored
