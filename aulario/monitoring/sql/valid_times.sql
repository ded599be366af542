-- The moment that each valid time in the monitor, the run reports or the log stands for.
WITH written AS (
    SELECT unnest([start_ts, end_ts]) AS text FROM etl_monitor
    UNION SELECT unnest([start_ts, end_ts]) FROM run_metrics
    UNION SELECT ts FROM event_log_append
)
SELECT text, try_cast(text AS TIMESTAMP) AS moment
FROM written
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    AND text NOT LIKE '0000%'
    AND moment IS NOT NULL
