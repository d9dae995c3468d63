SELECT host, min(ts) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM (
    SELECT host, ts, net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
    FROM samples WHERE ts <= TIMESTAMP '2024-04-01'
    QUALIFY ts > max(ts) OVER (PARTITION BY host) - INTERVAL 10 MINUTE
)
GROUP BY host
