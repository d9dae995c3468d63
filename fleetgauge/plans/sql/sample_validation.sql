SELECT host, ts_text, landed_at, concat_ws(',',
    CASE WHEN ts IS NULL THEN 'bad_time' END,
    CASE WHEN cpu_load_percent < 0 OR cpu_load_percent > 100 THEN 'cpu_range' END,
    CASE WHEN least(ram_total_gb, ram_used_gb, ram_free_gb, disk_total_gb, disk_used_gb, disk_free_gb,
        net_in_total_mb, net_out_total_mb) < 0 THEN 'negative' END,
    CASE WHEN ram_used_gb > ram_total_gb OR ram_free_gb > ram_total_gb
        OR disk_used_gb > disk_total_gb OR disk_free_gb > disk_total_gb THEN 'over_total' END,
    CASE WHEN list_count([ram_total_gb, ram_used_gb, ram_free_gb]) IN (1, 2)
        OR list_count([disk_total_gb, disk_used_gb, disk_free_gb]) IN (1, 2)
        OR list_count([net_in_total_mb, net_out_total_mb]) = 1 THEN 'partial_group' END) AS reasons
FROM all_samples
WHERE reasons != ''
