WITH counts AS (SELECT merchant_id, COUNT(DISTINCT application_id) AS n FROM applications WHERE merchant_id IN (SELECT merchant_id FROM merchants) GROUP BY merchant_id),
top AS (SELECT merchant_id, row_number() OVER (ORDER BY n DESC, merchant_id) AS place FROM counts QUALIFY place <= 10000),
new AS (SELECT merchant_id, row_number() OVER (ORDER BY place) AS place FROM top WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_index))
SELECT merchant_idx, merchant_id, FALSE AS is_new, merchant_id IN (SELECT merchant_id FROM top) AS frequent FROM merchant_index
UNION ALL
SELECT (SELECT COUNT(*) FROM merchant_index) - 1 + place, merchant_id, TRUE, TRUE FROM new
