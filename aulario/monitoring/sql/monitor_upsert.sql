SELECT * EXCLUDE (report_id)
FROM (SELECT * FROM etl_monitor UNION ALL BY NAME SELECT * FROM run_records)
WHERE run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY report_id DESC NULLS LAST) = 1
