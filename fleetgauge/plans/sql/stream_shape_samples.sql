SELECT host, ts_text, cpu_load_percent, net_in_total_mb, net_out_total_mb FROM shaped
