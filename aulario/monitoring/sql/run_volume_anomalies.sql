WITH compared AS (
    SELECT run_id, log_path, final_rows, quantile_disc(final_rows, 0.5) OVER previous AS baseline
    FROM timed_runs
    WHERE status = 'OK' AND log_path IS NOT NULL AND final_rows IS NOT NULL AND started IS NOT NULL
    WINDOW previous AS (
        PARTITION BY log_path ORDER BY started, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER previous = 7
)
SELECT *,
    CASE WHEN final_rows < baseline / 2 THEN 'drop' WHEN final_rows > baseline * 1.5 THEN 'surge' END
        AS kind
FROM compared
WHERE kind IS NOT NULL
