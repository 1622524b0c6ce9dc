WITH apps AS (SELECT DISTINCT * FROM applications),
tgt AS (
    SELECT user_id, application_id AS target_id, started_at AS target_at, merchant_id AS target_merchant
    FROM apps QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1
),
hist AS (SELECT a.*, t.target_at, t.target_id FROM apps a JOIN tgt t ON t.user_id = a.user_id WHERE a.started_at < t.target_at),
hist_users AS (SELECT DISTINCT user_id FROM hist),
lastapp AS (SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1),
merch AS (SELECT merchant_id, any_value(industry) AS industry FROM merchants GROUP BY merchant_id),
lv0 AS (
    SELECT l.user_id, NULLIF(regexp_replace(lower(trim(m.industry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS merchant_industry, NULLIF(regexp_replace(lower(trim(l.product_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS product_type,
           NULLIF(regexp_replace(lower(trim((CASE WHEN strpos(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@') = 0 OR string_split(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] = '' THEN NULL ELSE string_split(lower(trim(l.email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '@')[-1] END), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS email_domain,
           NULLIF(regexp_replace(lower(trim(l.billing_city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS billing_city, NULLIF(regexp_replace(lower(trim(l.billing_region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS billing_region
    FROM lastapp l LEFT JOIN merch m ON m.merchant_id = l.merchant_id
),
lv AS (
    SELECT user_id, merchant_industry, product_type, email_domain, NULLIF(regexp_replace(lower(trim((CASE WHEN strpos(email_domain, '.') = 0 OR string_split(email_domain, '.')[-1] = '' THEN NULL ELSE string_split(email_domain, '.')[-1] END), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r_]+', '_', 'g'), '') AS email_domain_suffix,
           billing_city, billing_region
    FROM lv0
),
long AS (
    SELECT user_id, 'merchant_industry' AS feature, merchant_industry AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70) UNION ALL
    SELECT user_id, 'product_type' AS feature, product_type AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70) UNION ALL
    SELECT user_id, 'email_domain' AS feature, email_domain AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70) UNION ALL
    SELECT user_id, 'email_domain_suffix' AS feature, email_domain_suffix AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70) UNION ALL
    SELECT user_id, 'billing_city' AS feature, billing_city AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70) UNION ALL
    SELECT user_id, 'billing_region' AS feature, billing_region AS value FROM lv WHERE (('0x' || substr(md5('split:23:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.70)
),
c AS (SELECT feature, value, COUNT(*)::BIGINT AS train_users FROM long WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY train_users DESC, value ASC) - 1)::BIGINT AS index,
       train_users, (COUNT(*) OVER (PARTITION BY feature))::BIGINT AS unknown_index
FROM c
