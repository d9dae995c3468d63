SELECT host, ts, log_block FROM blocks
