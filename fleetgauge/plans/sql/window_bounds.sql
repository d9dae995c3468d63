SELECT max(ts) - INTERVAL 10 MINUTE AS window_start, max(ts) AS window_end FROM samples
