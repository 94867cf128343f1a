SELECT record_id, received_at, first_received_at,
    merchant_id, purchase_date, purchase_amount, category, city_id, state_id, installments,
    merchant_category_id, subsector_id
FROM latest_deliveries
