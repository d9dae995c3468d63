SELECT ts_text, net_in_total_mb, net_out_total_mb FROM raw_metrics
