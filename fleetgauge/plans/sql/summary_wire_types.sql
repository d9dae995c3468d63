SELECT replace(strftime(min(ts), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS window_start_ts,
    replace(strftime(max(ts), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM fleet_window
HAVING count(*) > 0
