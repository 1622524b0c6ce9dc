WITH d AS (SELECT DISTINCT * FROM step_log),
log AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch, step ORDER BY logged_at DESC) = 1)
SELECT run_id, epoch, step, loss,
       AVG(loss) OVER (PARTITION BY run_id, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_loss
FROM log WHERE split = 'train'
