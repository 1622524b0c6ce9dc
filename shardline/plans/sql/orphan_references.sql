WITH apps AS (SELECT DISTINCT * FROM applications), ev AS (SELECT DISTINCT * FROM loan_events)
SELECT 'applications.user_id' AS reference, COUNT(*)::BIGINT AS orphan_rows, COUNT(DISTINCT user_id)::BIGINT AS orphan_keys
FROM apps WHERE user_id NOT IN (SELECT user_id FROM borrowers)
UNION ALL
SELECT 'applications.merchant_id', COUNT(*)::BIGINT, COUNT(DISTINCT merchant_id)::BIGINT FROM apps WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
UNION ALL
SELECT 'loan_events.application_id', COUNT(*)::BIGINT, COUNT(DISTINCT application_id)::BIGINT FROM ev WHERE application_id NOT IN (SELECT application_id FROM apps)
