WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS s),
apps AS (SELECT DISTINCT * FROM applications),
mail AS (SELECT application_id, string_split(lower(trim(email, s)), '@') AS parts FROM apps, ws),
merch AS (SELECT merchant_id, any_value(industry) AS industry FROM merchants GROUP BY merchant_id),
cleaned AS (
    SELECT date_trunc('month', timezone('UTC', a.ingested_at))::DATE AS month,
           list_transform([m.industry, a.product_type, CASE WHEN len(parts) > 1 THEN parts[-1] END, a.billing_city, a.billing_region],
               lambda x: NULLIF(regexp_replace(lower(trim(x, s)), '[ \t\n\x0B\f\r_]+', '_', 'g'), '')) AS v
    FROM apps a JOIN mail USING (application_id) LEFT JOIN merch m ON m.merchant_id = a.merchant_id, ws
),
long AS (
    SELECT month, unnest(['merchant_industry', 'product_type', 'email_domain', 'billing_city', 'billing_region', 'email_domain_suffix']) AS feature,
           unnest(v || [CASE WHEN contains(v[3], '.') THEN NULLIF(string_split(v[3], '.')[-1], '') END]) AS value
    FROM cleaned
),
firsts AS (SELECT feature, value, MIN(month) AS month FROM long WHERE value IS NOT NULL GROUP BY feature, value),
new AS (SELECT feature, month, COUNT(*) AS new_values FROM firsts GROUP BY feature, month)
SELECT feature, month, COUNT(value) AS applications, COALESCE(any_value(new_values), 0) AS new_values,
       (SUM(COALESCE(any_value(new_values), 0)) OVER (PARTITION BY feature ORDER BY month) + 1)::BIGINT AS vocabulary_size
FROM long LEFT JOIN new USING (feature, month) GROUP BY feature, month
