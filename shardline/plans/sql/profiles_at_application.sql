WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS s),
apps AS (SELECT DISTINCT application_id, user_id, started_at FROM applications),
joined AS (
    SELECT a.application_id, a.user_id, a.started_at, b.* EXCLUDE (user_id)
    FROM apps a LEFT JOIN borrowers b ON b.user_id = a.user_id AND b.updated_at <= a.started_at
    QUALIFY row_number() OVER (PARTITION BY a.application_id ORDER BY b.updated_at DESC) = 1
)
SELECT application_id, user_id, updated_at AS profile_updated_at,
       (timezone('UTC', started_at)::DATE - date_of_birth)::INTEGER AS user_age_days,
       (timezone('UTC', started_at)::DATE - timezone('UTC', account_created_at)::DATE)::INTEGER AS account_age_days,
       NULLIF(regexp_replace(lower(trim(billing_city, s)), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS billing_city,
       NULLIF(regexp_replace(lower(trim(billing_region, s)), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS billing_region
FROM joined, ws
