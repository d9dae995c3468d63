SELECT host, window_minutes, min(ts) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM (SELECT *, max(ts) OVER (PARTITION BY host) AS anchor FROM samples),
    unnest([1, 10, 60, 360, 1440]) horizons(window_minutes)
WHERE ts > anchor - to_minutes(window_minutes)
GROUP BY ALL
