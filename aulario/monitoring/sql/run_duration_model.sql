WITH runs AS (
    SELECT run_id, source_csv_rows + source_json_rows + source_xml_rows AS input_rows, duration_s
    FROM etl_monitor
    WHERE status = 'OK' AND isfinite(duration_s) AND duration_s > 0 AND input_rows IS NOT NULL
)
SELECT *,
    CASE
        WHEN min(input_rows) OVER () = max(input_rows) OVER () THEN avg(duration_s) OVER ()
        ELSE regr_intercept(duration_s, input_rows) OVER ()
            + regr_slope(duration_s, input_rows) OVER () * input_rows
    END AS expected_s,
    duration_s > 2 * expected_s AS slow
FROM runs
