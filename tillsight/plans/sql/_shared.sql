WITH ranked_merchants AS (
    SELECT *, coalesce(list_position(['A', 'B', 'C', 'D'], most_recent_sales_range), 5) AS grade_rank
    FROM merchants
),
best_merchants AS (
    SELECT * EXCLUDE (grade_rank)
    FROM ranked_merchants
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id
        ORDER BY grade_rank, merchant_name, city_id, state_id, merchant_category_id, subsector_id,
            merchant_group_id, most_recent_sales_range, most_recent_purchases_range, numerical_1, numerical_2,
            avg_sales_lag3, avg_purchases_lag3, active_months_lag3,
            avg_sales_lag6, avg_purchases_lag6, active_months_lag6,
            avg_sales_lag12, avg_purchases_lag12, active_months_lag12
    ) = 1
),
dimension AS (
    SELECT * EXCLUDE (merchant_category_id, subsector_id)
        RENAME (city_id AS merchant_city_id, state_id AS merchant_state_id)
    FROM best_merchants
),
cleaned AS (
    SELECT *,
        try_cast(purchase_date AS TIMESTAMP) AS purchased_at,
        strftime(purchased_at, '%b %Y') AS month,
        strftime(purchased_at, '%Y-%m') AS year_month,
        hour(purchased_at)::INT AS hour,
        coalesce(category, 'Unknown category') AS product,
        (purchase_amount::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM purchases
),
sales AS (
    SELECT p.*, coalesce(m.merchant_name, p.merchant_id) AS merchant, m.city_id AS merchant_city
    FROM cleaned p LEFT JOIN best_merchants m USING (merchant_id)
),
scored AS (
    SELECT *,
        1 - pow(0.771, installments) AS cumulative_default,
        CASE WHEN installments <= 1 THEN 0.25
            ELSE 0.25 - cumulative_default * (1 - floor(installments / 2) / installments) END AS margin,
        purchase_amount * margin AS expected_profit
    FROM cleaned
    WHERE installments <> 999
),
deliveries AS (
    SELECT *,
        try_cast(purchase_date AS TIMESTAMP) AS purchased_at,
        coalesce(category, 'Unknown category') AS product,
        (purchase_amount::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM purchase_feed
),
latest_deliveries AS (
    SELECT *, min(received_at) OVER (PARTITION BY record_id) AS first_received_at
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
),
csv_records AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) AS fields
    FROM merchant_csv_lines
    WHERE regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){20}')
),
csv_malformed AS (
    SELECT * FROM merchant_csv_lines ANTI JOIN csv_records USING (file_name, line_no) WHERE line_no <> 1
),
exported AS (
    WITH typed AS (
        SELECT *,
            list_transform(fields, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN f END) AS integers,
            list_transform(fields, lambda f: CASE
                WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS numbers
        FROM csv_records
        WHERE line_no <> 1
    )
    SELECT file_name, line_no,
        fields[1] AS merchant_id,
        fields[2] AS merchant_name,
        try_cast(integers[3] AS INT) AS city_id,
        try_cast(integers[4] AS INT) AS state_id,
        try_cast(integers[5] AS INT) AS merchant_category_id,
        try_cast(integers[6] AS INT) AS subsector_id,
        try_cast(integers[7] AS BIGINT) AS merchant_group_id,
        fields[8] AS most_recent_sales_range,
        fields[9] AS most_recent_purchases_range,
        numbers[10] AS numerical_1,
        numbers[11] AS numerical_2,
        numbers[12] AS avg_sales_lag3,
        numbers[13] AS avg_purchases_lag3,
        try_cast(integers[14] AS INT) AS active_months_lag3,
        numbers[15] AS avg_sales_lag6,
        numbers[16] AS avg_purchases_lag6,
        try_cast(integers[17] AS INT) AS active_months_lag6,
        numbers[18] AS avg_sales_lag12,
        numbers[19] AS avg_purchases_lag12,
        try_cast(integers[20] AS INT) AS active_months_lag12
    FROM typed
),
best_exported AS (
    SELECT *
    FROM exported
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id
        ORDER BY list_position(['A', 'B', 'C', 'D'], most_recent_sales_range), merchant_name, city_id, state_id,
            merchant_category_id, subsector_id, merchant_group_id,
            most_recent_sales_range, most_recent_purchases_range, numerical_1, numerical_2,
            avg_sales_lag3, avg_purchases_lag3, active_months_lag3,
            avg_sales_lag6, avg_purchases_lag6, active_months_lag6,
            avg_sales_lag12, avg_purchases_lag12, active_months_lag12, file_name, line_no
    ) = 1
)
