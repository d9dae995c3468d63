SELECT run_id, r.host, anchor AS window_end_ts,
    count(*) FILTER (landed_at <= run_at) AS seen_count, avg(ratio) FILTER (landed_at <= run_at) AS seen_avg_ratio,
    count(*) AS revised_count, avg(ratio) AS revised_avg_ratio
FROM run_anchors r JOIN samples s
    ON s.host IS NOT DISTINCT FROM r.host AND ts <= anchor AND ts > anchor - INTERVAL 10 MINUTE
GROUP BY ALL
HAVING revised_count > seen_count
