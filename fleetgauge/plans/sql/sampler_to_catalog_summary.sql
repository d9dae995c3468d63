WITH landed AS (
    SELECT load_date, ts, cpu_load_percent, net_in_total_mb, net_out_total_mb,
        ts > max(ts) OVER (PARTITION BY load_date) - INTERVAL 10 MINUTE AS in_window
    FROM (SELECT DISTINCT ts::DATE AS load_date FROM shaped) JOIN shaped ON ts::DATE <= load_date
)
SELECT load_date, count(*) AS blocks_logged, count(*) AS rows_loaded,
    count(cpu_load_percent) + count(net_in_total_mb) + count(net_out_total_mb) AS values_loaded,
    min(ts) FILTER (in_window) AS window_start_ts, max(ts) AS window_end_ts,
    count(*) FILTER (in_window) AS points_count,
    avg(net_in_total_mb / nullif(net_out_total_mb, 0)) FILTER (in_window) AS avg_ratio_in_out
FROM landed
GROUP BY load_date
