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
),
hashed AS (
    SELECT *, ('0x' || substr(md5('split:23:' || CAST(idx AS VARCHAR)), 1, 8))::BIGINT AS hash
    FROM valid
),
split AS (
    SELECT *,
           CASE WHEN hash / 4294967296.0 < 0.70 THEN 'train'
                WHEN hash / 4294967296.0 < 0.85 THEN 'validation'
                ELSE 'test' END AS split
    FROM hashed
), m AS (SELECT COUNT(*) AS m FROM merchant_index)
SELECT 'items' AS key, CAST(m AS VARCHAR) AS value FROM m
UNION ALL SELECT 'output_size', CAST(m AS VARCHAR) FROM m
UNION ALL SELECT split || '_size', CAST(COUNT(*) AS VARCHAR) FROM split GROUP BY split
UNION ALL SELECT * FROM (VALUES ('input_size', '645'), ('hidden_size', '128'), ('batch_size', '4'), ('readers', '4'),
    ('epochs', '3'), ('learning_rate', '0.001'), ('train_shards', '6'), ('validation_shards', '2'), ('test_shards', '2'),
    ('split_seed', '23'), ('set_truncate', '5'), ('set_length', '10'), ('dropout', '0.5'), ('summary_steps', '100')) t(key, value)
