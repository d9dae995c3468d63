SELECT host, ts, bytes_recv, round_even(bytes_recv / 2 ** 20, 2) AS recv_mb FROM readings
