WITH apps AS (SELECT DISTINCT * FROM applications),
r AS (
    SELECT a.*, list_sort(list_distinct(list_filter([
        CASE WHEN a.amount_requested IS NULL OR a.amount_requested <= 0 THEN 'bad_amount' END,
        CASE WHEN a.merchant_id NOT IN (SELECT merchant_id FROM merchants) THEN 'unknown_merchant' END,
        CASE WHEN a.user_id NOT IN (SELECT user_id FROM borrowers) THEN 'unknown_user' END,
        CASE WHEN a.fico_score IS NOT NULL AND (a.fico_score < 300 OR a.fico_score > 850) THEN 'bad_fico' END,
        CASE WHEN a.ingested_at < a.started_at THEN 'ingested_before_start' END
    ], lambda x: x IS NOT NULL))) AS reasons
    FROM apps a
),
rr AS (SELECT *, list_has_any(reasons, ['bad_amount', 'unknown_merchant', 'unknown_user']) AS rejected FROM r)
SELECT application_id, user_id, merchant_id, started_at, ingested_at, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
       regexp_replace(lower(trim(product_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ' +', '_', 'g') AS product_type, amount_requested, downpayment_amount,
       loan_amount, term_months, CASE WHEN fico_score BETWEEN 300 AND 850 THEN fico_score END AS fico_score, stated_annual_income
FROM rr WHERE NOT rejected
