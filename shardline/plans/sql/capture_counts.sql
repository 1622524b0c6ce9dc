WITH apps AS (SELECT DISTINCT * FROM applications), cap AS (SELECT DISTINCT application_id FROM loan_events WHERE lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'captured')
SELECT a.user_id, COUNT(*)::BIGINT AS start_count, (COUNT(cap.application_id))::BIGINT AS capture_count,
       COUNT(cap.application_id)::DOUBLE / COUNT(*) AS capture_rate
FROM apps a LEFT JOIN cap ON cap.application_id = a.application_id GROUP BY a.user_id
