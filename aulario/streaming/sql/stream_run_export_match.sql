WITH timed AS (
    SELECT *, epoch_us(coalesce(moment, recibido)) AS micros
    FROM log_events JOIN event_log_append USING (linea_id) LEFT JOIN valid_times ON text = ts
)
SELECT r.linea_id, r.run_id, r.log_path, e.linea_id AS export_linea_id,
    (e.micros - r.micros) / 1e6 AS wait_s
FROM timed r
    LEFT JOIN timed e ON e.event = 'export_done' AND e.log_path = r.log_path
        AND e.micros BETWEEN r.micros AND r.micros + 600000000
WHERE r.status = 'OK' AND json_type(r.body, 'run_id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY r.linea_id ORDER BY e.micros, e.linea_id) = 1
