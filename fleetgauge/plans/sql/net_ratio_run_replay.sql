SELECT run_id, r.host, run_at, min(ts) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM run_anchors r JOIN samples s
    ON s.host IS NOT DISTINCT FROM r.host AND landed_at <= run_at AND ts > anchor - INTERVAL 10 MINUTE
GROUP BY ALL
