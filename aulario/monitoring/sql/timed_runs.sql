-- The monitor's runs with their start and end, which are null unless valid.
SELECT m.*, s.moment AS started, e.moment AS ended
FROM etl_monitor m
    LEFT JOIN valid_times s ON s.text = start_ts
    LEFT JOIN valid_times e ON e.text = end_ts
