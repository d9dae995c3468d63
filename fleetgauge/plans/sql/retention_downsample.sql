WITH aged AS (SELECT *, ts < (SELECT max(landed_at)::DATE - 2 FROM raw_metrics) AS old FROM samples)
SELECT 'raw' AS grain, host, ts, 1::BIGINT AS row_count, cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb,
    disk_total_gb, disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb
FROM aged WHERE NOT old
UNION ALL
SELECT 'hour', host, date_trunc('hour', ts), count(*), avg(COLUMNS('^(cpu|ram|disk)_')),
    last(net_in_total_mb ORDER BY ts, net_in_total_mb) FILTER (net_in_total_mb IS NOT NULL),
    last(net_out_total_mb ORDER BY ts, net_out_total_mb) FILTER (net_out_total_mb IS NOT NULL)
FROM aged WHERE old
GROUP BY host, date_trunc('hour', ts)
