WITH records AS (
    SELECT *, grade_rank = min(grade_rank) OVER (PARTITION BY merchant_id) AS has_best_grade, m AS record
    FROM ranked_merchants m
    WHERE merchant_id IS NOT NULL
)
SELECT merchant_id, count(*) AS records, count(DISTINCT record) AS distinct_records,
    concat_ws(',',
        CASE WHEN count(DISTINCT [merchant_name]) > 1 THEN 'merchant_name' END,
        CASE WHEN count(DISTINCT [city_id]) > 1 THEN 'city_id' END,
        CASE WHEN count(DISTINCT [state_id]) > 1 THEN 'state_id' END,
        CASE WHEN count(DISTINCT [merchant_category_id]) > 1 THEN 'merchant_category_id' END,
        CASE WHEN count(DISTINCT [subsector_id]) > 1 THEN 'subsector_id' END,
        CASE WHEN count(DISTINCT [merchant_group_id]) > 1 THEN 'merchant_group_id' END,
        CASE WHEN count(DISTINCT [most_recent_sales_range]) > 1 THEN 'most_recent_sales_range' END,
        CASE WHEN count(DISTINCT [most_recent_purchases_range]) > 1 THEN 'most_recent_purchases_range' END,
        CASE WHEN count(DISTINCT [numerical_1]) > 1 THEN 'numerical_1' END,
        CASE WHEN count(DISTINCT [numerical_2]) > 1 THEN 'numerical_2' END,
        CASE WHEN count(DISTINCT [avg_sales_lag3]) > 1 THEN 'avg_sales_lag3' END,
        CASE WHEN count(DISTINCT [avg_purchases_lag3]) > 1 THEN 'avg_purchases_lag3' END,
        CASE WHEN count(DISTINCT [active_months_lag3]) > 1 THEN 'active_months_lag3' END,
        CASE WHEN count(DISTINCT [avg_sales_lag6]) > 1 THEN 'avg_sales_lag6' END,
        CASE WHEN count(DISTINCT [avg_purchases_lag6]) > 1 THEN 'avg_purchases_lag6' END,
        CASE WHEN count(DISTINCT [active_months_lag6]) > 1 THEN 'active_months_lag6' END,
        CASE WHEN count(DISTINCT [avg_sales_lag12]) > 1 THEN 'avg_sales_lag12' END,
        CASE WHEN count(DISTINCT [avg_purchases_lag12]) > 1 THEN 'avg_purchases_lag12' END,
        CASE WHEN count(DISTINCT [active_months_lag12]) > 1 THEN 'active_months_lag12' END
    ) AS differing_columns,
    count(DISTINCT record) FILTER (has_best_grade) > 1 AS grade_tie
FROM records
GROUP BY merchant_id
HAVING count(*) > 1
