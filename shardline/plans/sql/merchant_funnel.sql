WITH apps AS (SELECT DISTINCT application_id, merchant_id, status FROM applications),
ev AS (SELECT DISTINCT event_id, application_id, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS t FROM loan_events),
flags AS (
    SELECT application_id, MAX(CASE WHEN t = 'captured' THEN 1 ELSE 0 END) AS cap, MAX(CASE WHEN t = 'refunded' THEN 1 ELSE 0 END) AS ref
    FROM ev GROUP BY application_id
)
SELECT a.merchant_id, COUNT(*)::BIGINT AS applications,
       (COUNT(*) FILTER (WHERE lower(trim(a.status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'approved'))::BIGINT AS approved,
       (COUNT(*) FILTER (WHERE f.cap = 1))::BIGINT AS captured,
       (COUNT(*) FILTER (WHERE f.ref = 1))::BIGINT AS refunded,
       (COUNT(*) FILTER (WHERE f.cap = 1))::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE lower(trim(a.status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'approved'), 0) AS capture_rate
FROM apps a LEFT JOIN flags f ON f.application_id = a.application_id
GROUP BY a.merchant_id
