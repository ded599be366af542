SELECT DISTINCT r.* EXCLUDE (output_rows, recibido) REPLACE (
    coalesce(end_ts, strftime(recibido, '%Y-%m-%dT%H:%M:%S.%f')) AS end_ts,
    CASE
        WHEN coalesce(duration_s, 0) = 0 AND start_ts <> ''
            THEN (epoch_us(if(end_ts IS NULL, recibido, e.moment)) - epoch_us(s.moment)) / 1e6
        ELSE duration_s
    END AS duration_s
)
FROM run_metrics r
    LEFT JOIN valid_times s ON s.text = start_ts
    LEFT JOIN valid_times e ON e.text = end_ts
