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
elems AS (SELECT unnest(merchant_set) AS item FROM split WHERE split = 'train'),
freq AS (SELECT item, COUNT(*)::BIGINT AS n FROM elems WHERE item IS NOT NULL GROUP BY item),
bal AS (
    SELECT item, n, (SELECT SUM(n) FROM freq)::DOUBLE / ((SELECT COUNT(*) FROM freq) * n) AS weight FROM freq
),
norm AS (
    SELECT item, n,
           CASE WHEN (SELECT MAX(weight) FROM bal) = (SELECT MIN(weight) FROM bal) THEN 1.0
                ELSE (weight - (SELECT MIN(weight) FROM bal)) / ((SELECT MAX(weight) FROM bal) - (SELECT MIN(weight) FROM bal)) END AS weight
    FROM bal
), m AS (SELECT COUNT(*) AS m FROM merchant_index)
SELECT s.idx, s.label,
       CASE WHEN s.label >= 0 AND s.label < m.m THEN COALESCE(norm.weight, 1.0) ELSE 0.0 END AS weight
FROM split s CROSS JOIN m LEFT JOIN norm ON norm.item = s.label
