WITH counted AS (
    SELECT *, body -> if((body ->> 'final_rows') IS NULL, 'output_rows', 'final_rows') AS produced
    FROM log_events
)
SELECT linea_id, coalesce(body ->> 'ts', strftime(recibido, '%Y-%m-%dT%H:%M:%S.%f')) AS ts,
    body ->> 'run_id' AS run_id, body ->> 'event' AS event, body ->> 'status' AS status,
    body ->> 'level' AS level, coalesce(body ->> 'msg', body ->> 'message') AS msg,
    if(json_type(produced) LIKE '%BIGINT', try_cast(produced AS BIGINT), NULL) AS final_rows
FROM counted
