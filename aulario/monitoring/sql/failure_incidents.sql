WITH runs AS (
    SELECT *,
        first_value(if(status = 'OK', run_id, NULL) IGNORE NULLS) OVER ahead AS recovery_run_id,
        first_value(if(status = 'OK', started, NULL) IGNORE NULLS) OVER ahead AS recovered
    FROM timed_runs
    WHERE status IN ('OK', 'FAILED') AND log_path IS NOT NULL AND started IS NOT NULL
    WINDOW ahead AS (
        PARTITION BY log_path ORDER BY started, run_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT log_path, first(run_id ORDER BY started, run_id) AS first_run_id, count(*) AS failed_runs,
    recovery_run_id, (epoch_us(max(recovered)) - epoch_us(min(started))) / 1e6 AS recovery_s
FROM runs
WHERE status = 'FAILED'
GROUP BY log_path, recovery_run_id
