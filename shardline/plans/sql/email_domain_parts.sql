WITH apps AS (SELECT DISTINCT * FROM applications),
d AS (SELECT application_id, (CASE WHEN strpos(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@') = 0 OR string_split(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] = '' THEN NULL ELSE string_split(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] END) AS email_domain FROM apps)
SELECT application_id, email_domain, (CASE WHEN strpos(email_domain, '.') = 0 OR string_split(email_domain, '.')[-1] = '' THEN NULL ELSE string_split(email_domain, '.')[-1] END) AS email_domain_suffix FROM d
