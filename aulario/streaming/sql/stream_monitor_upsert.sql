SELECT * FROM last_run_events
