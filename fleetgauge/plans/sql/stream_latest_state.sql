SELECT host, max(ts) AS last_ts, count(*) AS row_count,
    last(cpu_load_percent ORDER BY cpu_load_percent IS NOT NULL, ts, cpu_load_percent) AS cpu_load_percent,
    last(ram_total_gb ORDER BY ram_total_gb IS NOT NULL, ts, ram_total_gb) AS ram_total_gb,
    last(ram_used_gb ORDER BY ram_used_gb IS NOT NULL, ts, ram_used_gb) AS ram_used_gb,
    last(ram_free_gb ORDER BY ram_free_gb IS NOT NULL, ts, ram_free_gb) AS ram_free_gb,
    last(disk_total_gb ORDER BY disk_total_gb IS NOT NULL, ts, disk_total_gb) AS disk_total_gb,
    last(disk_used_gb ORDER BY disk_used_gb IS NOT NULL, ts, disk_used_gb) AS disk_used_gb,
    last(disk_free_gb ORDER BY disk_free_gb IS NOT NULL, ts, disk_free_gb) AS disk_free_gb,
    last(net_in_total_mb ORDER BY net_in_total_mb IS NOT NULL, ts, net_in_total_mb) AS net_in_total_mb,
    last(net_out_total_mb ORDER BY net_out_total_mb IS NOT NULL, ts, net_out_total_mb) AS net_out_total_mb
FROM samples
GROUP BY host
