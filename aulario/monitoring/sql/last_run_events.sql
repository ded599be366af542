-- The last event on each run in the log.
SELECT run_id, linea_id, log_path, status,
    body ->> 'start_ts' AS start_ts, body ->> 'end_ts' AS end_ts,
    CASE
        WHEN json_type(body, 'duration_s') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'duration_s' AS DOUBLE)
    END AS duration_s,
    final_rows
FROM log_events JOIN event_log_append USING (linea_id)
WHERE json_type(body, 'run_id') = 'VARCHAR'
QUALIFY linea_id = max(linea_id) OVER (PARTITION BY run_id)
