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
),
long AS (
    SELECT split, 'merchant_industry_last_idx' AS feature, 0 AS position, merchant_industry_last_idx AS value FROM split UNION ALL
    SELECT split, 'product_type_last_idx' AS feature, 1 AS position, product_type_last_idx AS value FROM split UNION ALL
    SELECT split, 'email_domain_last_idx' AS feature, 2 AS position, email_domain_last_idx AS value FROM split UNION ALL
    SELECT split, 'email_domain_suffix_last_idx' AS feature, 3 AS position, email_domain_suffix_last_idx AS value FROM split UNION ALL
    SELECT split, 'billing_address_city_last_idx' AS feature, 4 AS position, billing_address_city_last_idx AS value FROM split UNION ALL
    SELECT split, 'billing_address_region_last_idx' AS feature, 5 AS position, billing_address_region_last_idx AS value FROM split
),
tv AS (SELECT DISTINCT feature, value FROM long WHERE split = 'train' AND value IS NOT NULL),
grid AS (SELECT DISTINCT feature, s.split FROM long, (VALUES ('validation'), ('test')) s(split)),
unseen AS (
    SELECT l.feature, l.split, COUNT(*) AS unseen_rows, COUNT(DISTINCT l.value) AS unseen_values
    FROM long l LEFT JOIN tv ON tv.feature = l.feature AND tv.value = l.value
    WHERE l.split IN ('validation', 'test') AND l.value IS NOT NULL AND tv.value IS NULL
    GROUP BY l.feature, l.split
)
SELECT g.feature, g.split, COALESCE(u.unseen_rows, 0)::BIGINT AS unseen_rows,
       COALESCE(u.unseen_values, 0)::BIGINT AS unseen_values,
       (SELECT MAX(value) FROM tv WHERE tv.feature = g.feature)::BIGINT AS max_train_value
FROM grid g LEFT JOIN unseen u ON u.feature = g.feature AND u.split = g.split
