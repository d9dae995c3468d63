SELECT host, boot_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS point_count,
    arg_max(net_in_total_mb, ts) - arg_min(net_in_total_mb, ts) AS in_mb,
    arg_max(net_out_total_mb, ts) - arg_min(net_out_total_mb, ts) AS out_mb
FROM (
    SELECT *, 1 + count(*) FILTER (in_step < 0 OR out_step < 0) OVER (PARTITION BY host ORDER BY ts) AS boot_no
    FROM net_points
)
GROUP BY ALL
