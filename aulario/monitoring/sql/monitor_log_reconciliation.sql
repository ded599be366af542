SELECT run_id,
    CASE
        WHEN l.run_id IS NULL THEN 'only_in_monitor'
        WHEN m.run_id IS NULL THEN 'only_in_log'
        WHEN m.status IS DISTINCT FROM l.status THEN 'status_differs'
        WHEN m.final_rows IS DISTINCT FROM l.final_rows THEN 'rows_differ'
    END AS finding,
    m.status AS monitor_status, l.status AS log_status,
    m.final_rows AS monitor_final_rows, l.final_rows AS log_final_rows
FROM etl_monitor m FULL JOIN last_run_events l USING (run_id)
WHERE finding IS NOT NULL
