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
train AS (SELECT * FROM split WHERE split = 'train'),
keys AS (
    SELECT e.epoch::INTEGER AS epoch, t.idx,
           ((('0x' || substr(md5('shuffle:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(t.idx AS VARCHAR)), 1, 8))::BIGINT
             * 500000 + 2147483648) // 4294967296)::BIGINT AS key
    FROM train t, (VALUES (0), (1), (2)) e(epoch)
),
shards AS (
    SELECT epoch, idx, key, (key % 6)::INTEGER AS shard,
           (row_number() OVER (PARTITION BY epoch, key % 6 ORDER BY key, idx) - 1)::BIGINT AS pos
    FROM keys
),
stream AS (
    SELECT s.*, (s.shard // 2)::INTEGER AS reader,
           (row_number() OVER (PARTITION BY s.epoch, s.shard // 2 ORDER BY s.shard, s.pos) - 1)::BIGINT AS q
    FROM shards s WHERE s.epoch = 0
),
batches AS (
    SELECT reader, (q // 4)::BIGINT AS batch, COUNT(*)::INTEGER AS size,
           list(idx ORDER BY q) AS idxs
    FROM stream GROUP BY reader, q // 4
),
steps AS (
    SELECT *, (row_number() OVER (ORDER BY batch, reader) - 1)::BIGINT AS step FROM batches
),
m AS (SELECT COUNT(*) AS m FROM merchant_index),
delivered AS (
    SELECT st.step, s.reader, (s.q % 4)::INTEGER AS pos, t.*, m.m AS mm
    FROM stream s JOIN steps st ON st.reader = s.reader AND st.batch = s.q // 4
    JOIN train t ON t.idx = s.idx CROSS JOIN m
    WHERE st.step < (SELECT COUNT(*) FROM train) // 4
)
SELECT step, reader, pos, idx, merchant_industry_last_idx, product_type_last_idx, email_domain_last_idx, email_domain_suffix_last_idx, billing_address_city_last_idx, billing_address_region_last_idx,
       list_concat([COALESCE(x, mm) FOR x IN COALESCE(merchant_set, [])[1:5]], list_resize([]::BIGINT[], 10, mm))[1:10] AS item_set,
       [CAST(start_count_vector_minmax AS FLOAT), CAST(capture_count_vector_minmax AS FLOAT), CAST(capture_rate_vector_minmax AS FLOAT), CAST(mean_amount_requested_vector_minmax AS FLOAT), CAST(max_amount_requested_vector_minmax AS FLOAT), CAST(mean_downpayment_amount_vector_minmax AS FLOAT), CAST(mean_loan_amount_vector_minmax AS FLOAT), CAST(mean_term_vector_minmax AS FLOAT), CAST(mean_annual_income_vector_minmax AS FLOAT), CAST(mean_fico_vector_minmax AS FLOAT), CAST(user_age_days_vector_minmax AS FLOAT), CAST(account_age_days_vector_minmax AS FLOAT), CAST(time_since_last_app_days_vector_minmax AS FLOAT)] AS numeric,
       COALESCE(label, mm) AS label
FROM delivered
