SELECT host, ts, ts_text FROM shaped
