SELECT host, ts, ram_total_gb, ram_used_gb, ram_free_gb FROM shaped
