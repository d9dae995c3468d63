SELECT host, ts, disk_used_bytes, round_even(disk_used_bytes / 2 ** 30, 2) AS disk_used_gb FROM readings
