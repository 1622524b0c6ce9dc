WITH valid AS (
    SELECT DISTINCT idx, start_count_vector_minmax, capture_count_vector_minmax, capture_rate_vector_minmax, mean_amount_requested_vector_minmax, max_amount_requested_vector_minmax, mean_downpayment_amount_vector_minmax, mean_loan_amount_vector_minmax, mean_term_vector_minmax, mean_annual_income_vector_minmax, mean_fico_vector_minmax, user_age_days_vector_minmax, account_age_days_vector_minmax, time_since_last_app_days_vector_minmax, merchant_industry_last_idx, product_type_last_idx, email_domain_last_idx, email_domain_suffix_last_idx, billing_address_city_last_idx, billing_address_region_last_idx, merchant_set, label
    FROM examples
    WHERE start_count_vector_minmax IS NOT NULL
      AND capture_count_vector_minmax IS NOT NULL
      AND capture_rate_vector_minmax IS NOT NULL
      AND mean_amount_requested_vector_minmax IS NOT NULL
      AND max_amount_requested_vector_minmax IS NOT NULL
      AND mean_downpayment_amount_vector_minmax IS NOT NULL
      AND mean_loan_amount_vector_minmax IS NOT NULL
      AND mean_term_vector_minmax IS NOT NULL
      AND mean_annual_income_vector_minmax IS NOT NULL
      AND mean_fico_vector_minmax IS NOT NULL
      AND user_age_days_vector_minmax IS NOT NULL
      AND account_age_days_vector_minmax IS NOT NULL
      AND time_since_last_app_days_vector_minmax IS NOT NULL
), m AS (SELECT COUNT(*) AS m FROM merchant_index)
SELECT idx, merchant_industry_last_idx, product_type_last_idx, email_domain_last_idx, email_domain_suffix_last_idx, billing_address_city_last_idx, billing_address_region_last_idx,
       list_concat([COALESCE(x, m.m) FOR x IN COALESCE(merchant_set, [])[1:5]], list_resize([]::BIGINT[], 10, m.m))[1:10] AS item_set,
       [CAST(start_count_vector_minmax AS FLOAT), CAST(capture_count_vector_minmax AS FLOAT), CAST(capture_rate_vector_minmax AS FLOAT), CAST(mean_amount_requested_vector_minmax AS FLOAT), CAST(max_amount_requested_vector_minmax AS FLOAT), CAST(mean_downpayment_amount_vector_minmax AS FLOAT), CAST(mean_loan_amount_vector_minmax AS FLOAT), CAST(mean_term_vector_minmax AS FLOAT), CAST(mean_annual_income_vector_minmax AS FLOAT), CAST(mean_fico_vector_minmax AS FLOAT), CAST(user_age_days_vector_minmax AS FLOAT), CAST(account_age_days_vector_minmax AS FLOAT), CAST(time_since_last_app_days_vector_minmax AS FLOAT)] AS numeric,
       COALESCE(label, m.m) AS label
FROM valid, m
