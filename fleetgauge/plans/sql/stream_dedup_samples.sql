SELECT DISTINCT host, ts, cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb,
    disk_total_gb, disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb
FROM samples
