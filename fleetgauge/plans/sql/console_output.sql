SELECT min(ts) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM fleet_window
HAVING count(*) > 0
