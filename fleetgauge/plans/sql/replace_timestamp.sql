SELECT ts, net_in_total_mb, net_out_total_mb FROM all_samples
