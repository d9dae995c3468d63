SELECT max(ts) AS latest_ts FROM samples
