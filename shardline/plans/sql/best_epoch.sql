WITH d AS (SELECT DISTINCT * FROM step_log),
log AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch, step ORDER BY logged_at DESC) = 1),
ep AS (SELECT run_id, epoch, AVG(loss) AS loss, AVG(accuracy) AS accuracy FROM log WHERE split = 'validation' GROUP BY run_id, epoch),
runs AS (
    SELECT run_id,
           arg_max(epoch, (accuracy, epoch)) FILTER (WHERE accuracy IS NOT NULL) AS best_epoch,
           MAX(epoch) AS last_epoch, COUNT(*)::BIGINT AS epochs
    FROM ep GROUP BY run_id
)
SELECT r.run_id, r.best_epoch, b.accuracy AS best_accuracy, r.last_epoch, l.accuracy AS last_accuracy, r.epochs
FROM runs r LEFT JOIN ep b ON b.run_id = r.run_id AND b.epoch = r.best_epoch JOIN ep l ON l.run_id = r.run_id AND l.epoch = r.last_epoch
