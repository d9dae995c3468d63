SELECT host, ts, disk_total_gb, disk_used_gb, disk_free_gb FROM shaped
