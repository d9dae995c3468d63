SELECT host, ts_text, ts FROM all_samples
