SELECT min(ts) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM (
    SELECT ts, net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
    FROM decoded WHERE topic = 'system-metrics'
    QUALIFY ts > max(ts) OVER () - INTERVAL 10 MINUTE
)
HAVING count(*) > 0
