SELECT host, ts, cpu_load_percent FROM shaped
