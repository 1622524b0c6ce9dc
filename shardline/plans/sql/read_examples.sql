SELECT idx, start_count_vector_minmax, capture_count_vector_minmax, capture_rate_vector_minmax, mean_amount_requested_vector_minmax, max_amount_requested_vector_minmax, mean_downpayment_amount_vector_minmax, mean_loan_amount_vector_minmax, mean_term_vector_minmax, mean_annual_income_vector_minmax, mean_fico_vector_minmax, user_age_days_vector_minmax, account_age_days_vector_minmax, time_since_last_app_days_vector_minmax, merchant_industry_last_idx, product_type_last_idx, email_domain_last_idx, email_domain_suffix_last_idx, billing_address_city_last_idx, billing_address_region_last_idx, merchant_set, label
FROM examples
