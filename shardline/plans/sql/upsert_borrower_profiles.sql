WITH b AS (SELECT DISTINCT * FROM borrowers),
v AS (SELECT user_id, COUNT(*)::BIGINT AS versions FROM b GROUP BY user_id),
l AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)
SELECT l.user_id, lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS email, (CASE WHEN strpos(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@') = 0 OR string_split(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] = '' THEN NULL ELSE string_split(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] END) AS email_domain,
       l.date_of_birth, l.account_created_at, trim(l.billing_city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS billing_city, trim(l.billing_region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS billing_region,
       l.billing_postal_code, l.updated_at, v.versions
FROM l JOIN v ON v.user_id = l.user_id
