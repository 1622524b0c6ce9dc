WITH d AS (SELECT DISTINCT idx, start_count_vector_minmax, capture_count_vector_minmax, capture_rate_vector_minmax, mean_amount_requested_vector_minmax, max_amount_requested_vector_minmax, mean_downpayment_amount_vector_minmax, mean_loan_amount_vector_minmax, mean_term_vector_minmax, mean_annual_income_vector_minmax, mean_fico_vector_minmax, user_age_days_vector_minmax, account_age_days_vector_minmax, time_since_last_app_days_vector_minmax, merchant_industry_last_idx, product_type_last_idx, email_domain_last_idx, email_domain_suffix_last_idx, billing_address_city_last_idx, billing_address_region_last_idx, merchant_set, label FROM examples), m AS (SELECT COUNT(*) AS m FROM merchant_index),
r AS (
    SELECT idx, list_sort(list_distinct(list_filter([
        CASE WHEN COALESCE(start_count_vector_minmax IS NULL OR capture_count_vector_minmax IS NULL OR capture_rate_vector_minmax IS NULL OR mean_amount_requested_vector_minmax IS NULL OR max_amount_requested_vector_minmax IS NULL OR mean_downpayment_amount_vector_minmax IS NULL OR mean_loan_amount_vector_minmax IS NULL OR mean_term_vector_minmax IS NULL OR mean_annual_income_vector_minmax IS NULL OR mean_fico_vector_minmax IS NULL OR user_age_days_vector_minmax IS NULL OR account_age_days_vector_minmax IS NULL OR time_since_last_app_days_vector_minmax IS NULL, FALSE) THEN 'null_numeric' END,
        CASE WHEN COALESCE(start_count_vector_minmax < 0 OR start_count_vector_minmax > 1 OR capture_count_vector_minmax < 0 OR capture_count_vector_minmax > 1 OR capture_rate_vector_minmax < 0 OR capture_rate_vector_minmax > 1 OR mean_amount_requested_vector_minmax < 0 OR mean_amount_requested_vector_minmax > 1 OR max_amount_requested_vector_minmax < 0 OR max_amount_requested_vector_minmax > 1 OR mean_downpayment_amount_vector_minmax < 0 OR mean_downpayment_amount_vector_minmax > 1 OR mean_loan_amount_vector_minmax < 0 OR mean_loan_amount_vector_minmax > 1 OR mean_term_vector_minmax < 0 OR mean_term_vector_minmax > 1 OR mean_annual_income_vector_minmax < 0 OR mean_annual_income_vector_minmax > 1 OR mean_fico_vector_minmax < 0 OR mean_fico_vector_minmax > 1 OR user_age_days_vector_minmax < 0 OR user_age_days_vector_minmax > 1 OR account_age_days_vector_minmax < 0 OR account_age_days_vector_minmax > 1 OR time_since_last_app_days_vector_minmax < 0 OR time_since_last_app_days_vector_minmax > 1, FALSE) THEN 'numeric_out_of_range' END,
        CASE WHEN COALESCE(merchant_industry_last_idx IS NULL OR product_type_last_idx IS NULL OR email_domain_last_idx IS NULL OR email_domain_suffix_last_idx IS NULL OR billing_address_city_last_idx IS NULL OR billing_address_region_last_idx IS NULL, FALSE) THEN 'null_categorical' END,
        CASE WHEN COALESCE(merchant_set IS NULL, FALSE) THEN 'null_set' END,
        CASE WHEN COALESCE(len(list_filter(merchant_set, lambda x: x IS NULL OR x < 0 OR x > m.m)) > 0, FALSE) THEN 'item_out_of_range' END,
        CASE WHEN COALESCE(label IS NULL OR label < 0 OR label > m.m - 1, FALSE) THEN 'unknown_label' END
    ], lambda x: x IS NOT NULL))) AS reasons
    FROM d, m
)
SELECT idx, NOT list_contains(reasons, 'null_numeric') AS valid, reasons FROM r
