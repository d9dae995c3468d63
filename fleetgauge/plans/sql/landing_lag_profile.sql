SELECT host, count(*) AS row_count, min(lag) AS min_lag_us,
    list(lag ORDER BY lag)[ceil(0.5 * count(*))::BIGINT] AS p50_lag_us,
    list(lag ORDER BY lag)[ceil(0.99 * count(*))::BIGINT] AS p99_lag_us,
    max(lag) AS max_lag_us, count(*) FILTER (ts < anchor) AS out_of_order_count
FROM (
    SELECT host, ts, epoch_us(landed_at) - epoch_us(ts) AS lag,
        max(ts) OVER (PARTITION BY host ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS anchor
    FROM samples
)
GROUP BY host
