SELECT a.host, window_end_ts, count(i.ts) AS interval_count,
    coalesce(sum(i.in_mb), 0) AS in_mb, coalesce(sum(i.out_mb), 0) AS out_mb,
    sum(i.in_mb) / nullif(sum(i.out_mb), 0) AS increase_ratio
FROM (SELECT host, max(ts) AS window_end_ts FROM samples GROUP BY host) a
LEFT JOIN increases i ON i.host IS NOT DISTINCT FROM a.host AND prev_ts > window_end_ts - INTERVAL 10 MINUTE
GROUP BY a.host, window_end_ts
