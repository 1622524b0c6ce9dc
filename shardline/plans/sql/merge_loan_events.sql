WITH ev AS (SELECT DISTINCT *, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS t FROM loan_events),
latest AS (SELECT application_id, t AS state, event_at AS last_event_at FROM ev
           QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY event_at DESC, event_id DESC) = 1)
SELECT e.application_id, l.state, l.last_event_at, (COUNT(*) FILTER (WHERE e.t = 'captured'))::BIGINT AS capture_count,
       CAST(SUM(CASE WHEN e.t = 'captured' THEN COALESCE(e.amount, 0) ELSE 0 END) AS DECIMAL(22,2)) AS captured_amount,
       CAST(SUM(CASE WHEN e.t = 'refunded' THEN COALESCE(e.amount, 0) ELSE 0 END) AS DECIMAL(22,2)) AS refunded_amount,
       COUNT(DISTINCT e.event_id)::BIGINT AS events
FROM ev e JOIN latest l ON l.application_id = e.application_id GROUP BY e.application_id, l.state, l.last_event_at
