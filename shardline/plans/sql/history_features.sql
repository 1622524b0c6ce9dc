WITH apps AS (SELECT DISTINCT * FROM applications),
tgt AS (
    SELECT user_id, application_id AS target_id, started_at AS target_at, merchant_id AS target_merchant
    FROM apps QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1
),
hist AS (SELECT a.*, t.target_at, t.target_id FROM apps a JOIN tgt t ON t.user_id = a.user_id WHERE a.started_at < t.target_at),
hist_users AS (SELECT DISTINCT user_id FROM hist),
cap AS (SELECT DISTINCT application_id FROM loan_events WHERE lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'captured'),
h AS (SELECT hist.*, cap.application_id IS NOT NULL AS captured FROM hist LEFT JOIN cap ON cap.application_id = hist.application_id),
prof AS (SELECT * FROM (SELECT DISTINCT * FROM borrowers) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1),
agg AS (
    SELECT user_id, target_at, COUNT(*)::BIGINT AS start_count, (COUNT(*) FILTER (WHERE captured))::BIGINT AS capture_count,
           AVG(amount_requested::DOUBLE) FILTER (WHERE amount_requested > 0) AS mean_amount_requested,
           MAX(amount_requested::DOUBLE) FILTER (WHERE amount_requested > 0) AS max_amount_requested,
           AVG(downpayment_amount::DOUBLE) AS mean_downpayment_amount, AVG(loan_amount::DOUBLE) AS mean_loan_amount,
           AVG(term_months::DOUBLE) AS mean_term, AVG(stated_annual_income::DOUBLE) AS mean_annual_income,
           AVG(fico_score::DOUBLE) FILTER (WHERE fico_score BETWEEN 300 AND 850) AS mean_fico,
           MAX(started_at) AS last_at
    FROM h GROUP BY user_id, target_at
),
hf AS (
    SELECT a.user_id, a.start_count, a.capture_count, a.capture_count::DOUBLE / a.start_count AS capture_rate,
           a.mean_amount_requested, a.max_amount_requested, a.mean_downpayment_amount, a.mean_loan_amount, a.mean_term,
           a.mean_annual_income, a.mean_fico,
           (CAST(timezone('UTC', a.target_at) AS DATE) - p.date_of_birth)::INTEGER AS user_age_days,
           (CAST(timezone('UTC', a.target_at) AS DATE) - CAST(timezone('UTC', p.account_created_at) AS DATE))::INTEGER AS account_age_days,
           (CAST(timezone('UTC', a.target_at) AS DATE) - CAST(timezone('UTC', a.last_at) AS DATE))::INTEGER AS time_since_last_app_days
    FROM agg a LEFT JOIN prof p ON p.user_id = a.user_id
)
SELECT * FROM hf
