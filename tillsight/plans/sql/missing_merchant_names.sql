SELECT count(*) AS null_names FROM merchants WHERE merchant_name IS NULL
