WITH apps AS (SELECT DISTINCT * FROM applications),
tgt AS (
    SELECT user_id, application_id AS target_id, started_at AS target_at, merchant_id AS target_merchant
    FROM apps QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1
),
hist AS (SELECT a.*, t.target_at, t.target_id FROM apps a JOIN tgt t ON t.user_id = a.user_id WHERE a.started_at < t.target_at),
hist_users AS (SELECT DISTINCT user_id FROM hist), m AS (SELECT COUNT(*) AS m FROM merchant_index)
SELECT t.user_id, t.target_id AS application_id, t.target_at AS started_at, t.target_merchant AS merchant_id,
       COALESCE(mi.merchant_idx, m.m)::BIGINT AS label
FROM tgt t JOIN hist_users hu ON hu.user_id = t.user_id CROSS JOIN m
LEFT JOIN (SELECT merchant_id, MIN(merchant_idx) AS merchant_idx FROM merchant_index GROUP BY merchant_id) mi ON mi.merchant_id = t.target_merchant
