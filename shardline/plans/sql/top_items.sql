WITH apps AS (SELECT DISTINCT * FROM applications),
c AS (
    SELECT a.merchant_id, COUNT(DISTINCT a.application_id)::BIGINT AS applications FROM apps a
    WHERE a.merchant_id IN (SELECT merchant_id FROM merchants) GROUP BY a.merchant_id
),
r AS (SELECT merchant_id, (row_number() OVER (ORDER BY applications DESC, merchant_id ASC) - 1)::BIGINT AS merchant_idx, applications FROM c)
SELECT merchant_id, merchant_idx, applications FROM r WHERE merchant_idx < 10000
