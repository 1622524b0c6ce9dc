WITH apps AS (SELECT DISTINCT * FROM applications)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS start_date, COUNT(*)::BIGINT AS rows,
       (COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(started_at) > 86400000000))::BIGINT AS late_rows,
       MAX(floor((epoch_us(ingested_at) - epoch_us(started_at)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM apps GROUP BY CAST(timezone('UTC', started_at) AS DATE)
