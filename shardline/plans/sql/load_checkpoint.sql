WITH m AS (SELECT COUNT(*) AS m FROM merchant_index),
c AS (SELECT DISTINCT tensor, row, values FROM checkpoint),
t AS (
    SELECT tensor, COUNT(*) AS n, COUNT(DISTINCT row) AS rows, MIN(row) AS min_row, MAX(row) AS max_row,
           MIN(len(values)) AS min_w, MAX(len(values)) AS max_w,
           list_bool_and([x = 0 FOR x IN arg_max(values, row)]) AS zero_last_row
    FROM c GROUP BY tensor
),
w AS (SELECT (SELECT max_w FROM t WHERE tensor = 'fc0.weight') AS fc0w, (SELECT rows FROM t WHERE tensor = 'fc0.weight') AS fc0r,
             (SELECT max_w FROM t WHERE tensor = 'fc1.weight') AS fc1w,
             13 + (SELECT SUM(max_w) FROM t WHERE tensor LIKE 'embedding%') AS in_w)
SELECT t.tensor, t.rows::BIGINT AS rows, t.max_w::INTEGER AS width, t.zero_last_row,
       (t.min_row = 0 AND t.max_row = t.rows - 1 AND t.n = t.rows AND t.min_w = t.max_w AND CASE
          WHEN t.tensor = 'embedding_bag.merchant_set' THEN t.rows = m.m + 1 AND t.max_w = 256
          WHEN t.tensor LIKE 'embedding.%' THEN t.zero_last_row
          WHEN t.tensor = 'fc0.weight' THEN t.max_w = w.in_w
          WHEN t.tensor = 'fc0.bias' THEN t.max_w = w.fc0r AND w.fc0r = w.fc1w
          WHEN t.tensor = 'fc1.weight' THEN t.rows = m.m AND t.max_w = w.fc0r
          WHEN t.tensor = 'fc1.bias' THEN t.max_w = m.m
          ELSE TRUE END) AS ok
FROM t, m, w
