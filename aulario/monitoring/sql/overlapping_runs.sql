WITH runs AS (
    SELECT * FROM timed_runs WHERE ended > started
)
SELECT log_path, a.run_id AS first_run_id, b.run_id AS second_run_id,
    (epoch_us(least(a.ended, b.ended)) - epoch_us(b.started)) / 1e6 AS overlap_s
FROM runs a JOIN runs b USING (log_path)
WHERE (a.started, a.run_id) < (b.started, b.run_id) AND b.started < a.ended
