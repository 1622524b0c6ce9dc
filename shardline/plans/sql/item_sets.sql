WITH apps AS (SELECT DISTINCT * FROM applications),
tgt AS (
    SELECT user_id, application_id AS target_id, started_at AS target_at, merchant_id AS target_merchant
    FROM apps QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1
),
hist AS (SELECT a.*, t.target_at, t.target_id FROM apps a JOIN tgt t ON t.user_id = a.user_id WHERE a.started_at < t.target_at),
hist_users AS (SELECT DISTINCT user_id FROM hist),
recent AS (
    SELECT h.user_id, mi.merchant_idx, MAX(h.started_at) AS latest
    FROM hist h JOIN merchant_index mi ON mi.merchant_id = h.merchant_id
    WHERE epoch_us(h.target_at) - epoch_us(h.started_at) <= 31536000000000
    GROUP BY h.user_id, mi.merchant_idx
),
sets AS (SELECT user_id, list(merchant_idx ORDER BY latest DESC, merchant_idx ASC) AS s FROM recent GROUP BY user_id)
SELECT hu.user_id, COALESCE(sets.s, []::BIGINT[]) AS merchant_set FROM hist_users hu LEFT JOIN sets ON sets.user_id = hu.user_id
