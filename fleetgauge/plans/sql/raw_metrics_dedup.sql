SELECT host, ts, cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb,
    disk_total_gb, disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb,
    landed_at, count(*) OVER (PARTITION BY host, ts) AS copy_count
FROM samples
QUALIFY 1 = row_number() OVER (PARTITION BY host, ts ORDER BY landed_at DESC,
    cpu_load_percent DESC NULLS LAST,
    ram_total_gb DESC NULLS LAST,
    ram_used_gb DESC NULLS LAST,
    ram_free_gb DESC NULLS LAST,
    disk_total_gb DESC NULLS LAST,
    disk_used_gb DESC NULLS LAST,
    disk_free_gb DESC NULLS LAST,
    net_in_total_mb DESC NULLS LAST,
    net_out_total_mb DESC NULLS LAST)
