SELECT host, ts, elapsed_us / 1e6 AS elapsed_s, rebooted, in_mb, out_mb,
    in_mb / elapsed_s AS in_mb_per_s, out_mb / elapsed_s AS out_mb_per_s
FROM increases
