SELECT count(*) AS rows_loaded, count(*) - count(ts) AS rows_without_time,
    max(ts) - INTERVAL 10 MINUTE AS window_start, max(ts) AS window_end,
    (SELECT count(*) FROM fleet_window) AS rows_in_window
FROM all_samples
