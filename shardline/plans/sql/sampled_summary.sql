WITH d AS (SELECT DISTINCT * FROM step_log),
log AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch, step ORDER BY logged_at DESC) = 1)
SELECT run_id, epoch, COUNT(*)::BIGINT AS sampled_steps, AVG(loss) AS loss, AVG(accuracy) AS accuracy
FROM log WHERE split = 'train' AND step % 100 = 0 GROUP BY run_id, epoch
