SELECT host, ts, net_in_total_mb, net_out_total_mb, ratio AS ratio_in_out FROM host_windows
