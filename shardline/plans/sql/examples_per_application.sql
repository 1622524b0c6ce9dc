WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS s),
apps AS (SELECT DISTINCT * FROM applications),
mail AS (SELECT application_id, string_split(lower(trim(email, s)), '@') AS parts FROM apps, ws),
merch AS (SELECT merchant_id, any_value(industry) AS industry FROM merchants GROUP BY merchant_id),
cleaned AS (
    SELECT a.application_id, list_transform([m.industry, a.product_type, CASE WHEN len(parts) > 1 THEN parts[-1] END, a.billing_city, a.billing_region],
               lambda x: NULLIF(regexp_replace(lower(trim(x, s)), '[ \t\n\x0B\f\r_]+', '_', 'g'), '')) AS v
    FROM apps a JOIN mail USING (application_id) LEFT JOIN merch m ON m.merchant_id = a.merchant_id, ws
),
cap AS (
    SELECT application_id, MIN(event_at) AS captured_at FROM (SELECT DISTINCT * FROM loan_events), ws
    WHERE lower(trim(event_type, s)) = 'captured' GROUP BY application_id
),
prof AS (SELECT DISTINCT ON (user_id) * FROM borrowers ORDER BY user_id, updated_at DESC),
pairs AS (
    SELECT t.application_id AS target, t.started_at AS target_at, h.*, COALESCE(cap.captured_at < t.started_at, FALSE) AS captured
    FROM apps t JOIN apps h ON h.user_id = t.user_id AND h.started_at < t.started_at LEFT JOIN cap ON cap.application_id = h.application_id
),
agg AS (
    SELECT target, target_at, user_id, COUNT(*) AS start_count, COUNT(*) FILTER (WHERE captured) AS capture_count,
           AVG(amount_requested::DOUBLE) FILTER (WHERE amount_requested > 0) AS mean_amount_requested,
           MAX(amount_requested::DOUBLE) FILTER (WHERE amount_requested > 0) AS max_amount_requested,
           AVG(downpayment_amount::DOUBLE) AS mean_downpayment_amount, AVG(loan_amount::DOUBLE) AS mean_loan_amount,
           AVG(term_months::DOUBLE) AS mean_term, AVG(stated_annual_income::DOUBLE) AS mean_annual_income,
           AVG(fico_score::DOUBLE) FILTER (WHERE fico_score BETWEEN 300 AND 850) AS mean_fico,
           MAX(started_at) AS last_at, arg_max(application_id, (started_at, application_id)) AS last_id
    FROM pairs GROUP BY target, target_at, user_id
),
recent AS (
    SELECT p.target, i.merchant_idx, MAX(p.started_at) AS latest FROM pairs p JOIN merchant_index i USING (merchant_id)
    WHERE epoch_us(p.target_at) - epoch_us(p.started_at) <= 31536000000000 GROUP BY p.target, i.merchant_idx
),
sets AS (SELECT target, list(merchant_idx ORDER BY latest DESC, merchant_idx) AS merchant_set FROM recent GROUP BY target)
SELECT a.target AS application_id, a.user_id, a.start_count, a.capture_count, a.capture_count / a.start_count AS capture_rate,
       a.mean_amount_requested, a.max_amount_requested, a.mean_downpayment_amount, a.mean_loan_amount, a.mean_term,
       a.mean_annual_income, a.mean_fico,
       (timezone('UTC', a.target_at)::DATE - p.date_of_birth)::INTEGER AS user_age_days,
       (timezone('UTC', a.target_at)::DATE - timezone('UTC', p.account_created_at)::DATE)::INTEGER AS account_age_days,
       (timezone('UTC', a.target_at)::DATE - timezone('UTC', a.last_at)::DATE)::INTEGER AS time_since_last_app_days,
       v[1] AS merchant_industry, v[2] AS product_type, v[3] AS email_domain,
       CASE WHEN contains(v[3], '.') THEN NULLIF(string_split(v[3], '.')[-1], '') END AS email_domain_suffix,
       v[4] AS billing_city, v[5] AS billing_region,
       COALESCE(merchant_set, []) AS merchant_set, COALESCE(i.merchant_idx, (SELECT COUNT(*) FROM merchant_index)) AS label
FROM agg a JOIN apps t ON t.application_id = a.target JOIN cleaned ON cleaned.application_id = a.last_id
LEFT JOIN prof p ON p.user_id = a.user_id LEFT JOIN sets USING (target) LEFT JOIN merchant_index i ON i.merchant_id = t.merchant_id
