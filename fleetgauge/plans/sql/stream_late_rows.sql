SELECT host, ts, landed_at,
    max(ts) OVER (PARTITION BY host ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS anchor_ts,
    epoch_us(anchor_ts) - epoch_us(ts) AS behind_us
FROM samples
QUALIFY behind_us >= 600000000
