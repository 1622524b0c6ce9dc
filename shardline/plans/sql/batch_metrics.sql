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
m AS (SELECT COUNT(*) AS m FROM merchant_index),
padded AS (
    SELECT s.idx, u.pos, CASE WHEN u.item IS NULL OR u.item < 0 OR u.item > m.m THEN m.m ELSE u.item END AS item
    FROM split s CROSS JOIN m,
         unnest(list_concat([COALESCE(x, m.m) FOR x IN COALESCE(s.merchant_set, [])[1:5]],
                            list_resize([]::BIGINT[], 10, m.m))[1:10]) WITH ORDINALITY AS u(item, pos)
),
bag AS (SELECT row AS item, CAST(values AS DOUBLE[]) AS v FROM checkpoint WHERE tensor = 'embedding_bag.merchant_set'),
set_elems AS (
    SELECT p.idx, e.k, SUM(e.val) AS val
    FROM padded p JOIN bag b ON b.item = p.item, unnest(b.v) WITH ORDINALITY AS e(val, k)
    GROUP BY p.idx, e.k
),
set_vec AS (SELECT idx, list(val ORDER BY k) AS v FROM set_elems GROUP BY idx),
x AS (
    SELECT s.idx, s.split, s.label,
           (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.merchant_industry_last_idx' AND row = CASE WHEN s.merchant_industry_last_idx IS NULL OR s.merchant_industry_last_idx < 0 OR s.merchant_industry_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.merchant_industry_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.merchant_industry_last_idx') ELSE s.merchant_industry_last_idx END) || (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.product_type_last_idx' AND row = CASE WHEN s.product_type_last_idx IS NULL OR s.product_type_last_idx < 0 OR s.product_type_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.product_type_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.product_type_last_idx') ELSE s.product_type_last_idx END) || (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.email_domain_last_idx' AND row = CASE WHEN s.email_domain_last_idx IS NULL OR s.email_domain_last_idx < 0 OR s.email_domain_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.email_domain_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.email_domain_last_idx') ELSE s.email_domain_last_idx END) || (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.email_domain_suffix_last_idx' AND row = CASE WHEN s.email_domain_suffix_last_idx IS NULL OR s.email_domain_suffix_last_idx < 0 OR s.email_domain_suffix_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.email_domain_suffix_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.email_domain_suffix_last_idx') ELSE s.email_domain_suffix_last_idx END) || (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.billing_address_city_last_idx' AND row = CASE WHEN s.billing_address_city_last_idx IS NULL OR s.billing_address_city_last_idx < 0 OR s.billing_address_city_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.billing_address_city_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.billing_address_city_last_idx') ELSE s.billing_address_city_last_idx END) || (SELECT CAST(values AS DOUBLE[]) FROM checkpoint WHERE tensor = 'embedding.billing_address_region_last_idx' AND row = CASE WHEN s.billing_address_region_last_idx IS NULL OR s.billing_address_region_last_idx < 0 OR s.billing_address_region_last_idx > (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.billing_address_region_last_idx') THEN (SELECT MAX(row) FROM checkpoint WHERE tensor = 'embedding.billing_address_region_last_idx') ELSE s.billing_address_region_last_idx END)
           || sv.v || CAST([start_count_vector_minmax, capture_count_vector_minmax, capture_rate_vector_minmax, mean_amount_requested_vector_minmax, max_amount_requested_vector_minmax, mean_downpayment_amount_vector_minmax, mean_loan_amount_vector_minmax, mean_term_vector_minmax, mean_annual_income_vector_minmax, mean_fico_vector_minmax, user_age_days_vector_minmax, account_age_days_vector_minmax, time_since_last_app_days_vector_minmax] AS DOUBLE[]) AS x
    FROM split s JOIN set_vec sv ON sv.idx = s.idx
),
w0 AS (SELECT row AS j, CAST(values AS DOUBLE[]) AS w FROM checkpoint WHERE tensor = 'fc0.weight'),
b0 AS (SELECT CAST(values AS DOUBLE[]) AS b FROM checkpoint WHERE tensor = 'fc0.bias'),
hidden AS (
    SELECT x.idx, w0.j, GREATEST(list_dot_product(x.x, w0.w) + b0.b[w0.j + 1], 0.0) AS h
    FROM x, w0, b0
),
hvec AS (SELECT idx, list(h ORDER BY j) AS h FROM hidden GROUP BY idx),
w1 AS (SELECT row AS k, CAST(values AS DOUBLE[]) AS w FROM checkpoint WHERE tensor = 'fc1.weight'),
b1 AS (SELECT CAST(values AS DOUBLE[]) AS b FROM checkpoint WHERE tensor = 'fc1.bias'),
logit AS (
    SELECT hv.idx, w1.k, list_dot_product(hv.h, w1.w) + b1.b[w1.k + 1] AS z
    FROM hvec hv, w1, b1
),
zmax AS (SELECT idx, MAX(z) AS zm FROM logit GROUP BY idx),
lse AS (SELECT l.idx, zm.zm, LN(SUM(EXP(l.z - zm.zm))) AS lse FROM logit l JOIN zmax zm ON zm.idx = l.idx GROUP BY l.idx, zm.zm),
logp AS (SELECT l.idx, l.k, l.z, (l.z - s.zm) - s.lse AS lp FROM logit l JOIN lse s ON s.idx = l.idx),
pred AS (SELECT idx, MIN(k) FILTER (WHERE z = zm) AS prediction FROM logit JOIN zmax USING (idx) GROUP BY idx),
scored AS (
    SELECT x.idx, x.split, x.label, p.prediction::BIGINT AS prediction,
           (SELECT lp FROM logp WHERE logp.idx = x.idx AND logp.k = p.prediction) AS prediction_logp,
           CASE WHEN x.label >= 0 AND x.label < m.m THEN (SELECT lp FROM logp WHERE logp.idx = x.idx AND logp.k = x.label) END AS label_logp,
           COALESCE(x.label >= 0 AND x.label < m.m, FALSE) AS known
    FROM x JOIN pred p ON p.idx = x.idx CROSS JOIN m
),
ord AS (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY idx) - 1) // 4 AS batch FROM scored WHERE split IN ('validation', 'test')),
batches AS (
    SELECT split, batch::BIGINT AS batch, COUNT(*)::INTEGER AS rows, COUNT(*) FILTER (WHERE known)::INTEGER AS known_rows,
           SUM(-label_logp) FILTER (WHERE known) / NULLIF(COUNT(*) FILTER (WHERE known), 0) AS loss,
           (COUNT(*) FILTER (WHERE known AND prediction = label))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE known), 0) AS accuracy
    FROM ord GROUP BY split, batch
),
sizes AS (SELECT n.split, COUNT(s.idx) AS rows FROM (VALUES ('validation'), ('test')) n(split) LEFT JOIN split s ON s.split = n.split GROUP BY n.split)
SELECT split, batch, rows, known_rows, loss, accuracy FROM batches
