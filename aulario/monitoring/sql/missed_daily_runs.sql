WITH runs AS (
    SELECT log_path, started::DATE AS day, status
    FROM timed_runs
    WHERE log_path IS NOT NULL AND started IS NOT NULL
), expected AS (
    SELECT log_path,
        unnest(generate_series(min(day), (SELECT max(day) FROM runs), INTERVAL 1 DAY))::DATE AS day
    FROM runs
    GROUP BY log_path
), missed AS (
    SELECT log_path, day, count(runs.day) AS attempts,
        day - (row_number() OVER (PARTITION BY log_path ORDER BY day))::INT AS stretch
    FROM expected LEFT JOIN runs USING (log_path, day)
    GROUP BY log_path, day
    HAVING count(*) FILTER (status = 'OK') = 0
)
SELECT log_path, min(day) AS first_day, max(day) AS last_day, count(*) AS missed_days,
    sum(attempts)::BIGINT AS attempts
FROM missed
GROUP BY log_path, stretch
