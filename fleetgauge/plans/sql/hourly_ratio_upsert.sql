SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS points_count, count(ratio) AS ratio_count,
    avg(ratio) AS avg_ratio_in_out, max(landed_at)::DATE AS last_load
FROM samples
GROUP BY ALL
