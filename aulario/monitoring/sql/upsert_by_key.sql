SELECT * FROM monitor_upsert
