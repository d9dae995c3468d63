SELECT count(*) AS rows_loaded, (SELECT count(*) FROM fleet_window) AS rows_in_window FROM raw_metrics
