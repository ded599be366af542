WITH days AS (
    SELECT started::DATE AS run_date, count(*) AS runs, count(DISTINCT log_path) AS installations,
        count(*) FILTER (status = 'OK') AS ok_runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
        count(*) FILTER (coalesce(status, '') NOT IN ('OK', 'FAILED')) AS other_runs,
        list(duration_s ORDER BY duration_s) FILTER (status = 'OK' AND isfinite(duration_s)) AS sorted,
        coalesce(sum(final_rows) FILTER (status = 'OK'), 0)::BIGINT AS rows_produced
    FROM timed_runs
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted, rows_produced), list_avg(sorted) AS mean_duration_s,
    sorted[(len(sorted) * 19 + 19) // 20] AS p95_duration_s, rows_produced
FROM days
