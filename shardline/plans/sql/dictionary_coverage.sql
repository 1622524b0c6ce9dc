WITH apps AS (SELECT DISTINCT * FROM applications)
SELECT date_trunc('month', CAST(timezone('UTC', started_at) AS DATE))::DATE AS month, COUNT(*)::BIGINT AS applications,
       (COUNT(*) FILTER (WHERE merchant_id IN (SELECT merchant_id FROM merchant_index)))::BIGINT AS in_dictionary,
       (COUNT(*) FILTER (WHERE merchant_id IN (SELECT merchant_id FROM merchant_index)))::DOUBLE / COUNT(*) AS share
FROM apps GROUP BY 1
