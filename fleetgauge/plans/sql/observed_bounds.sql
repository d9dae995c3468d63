SELECT min(ts) AS window_start_ts, max(ts) AS window_end_ts FROM fleet_window HAVING count(*) > 0
