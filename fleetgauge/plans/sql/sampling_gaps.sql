SELECT host, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us, gap_us // step - 1 AS missed_count
FROM (
    SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS gap_start, ts AS gap_end,
        if(interval_s > 0, interval_s, 5)::BIGINT * 1000000 AS step
    FROM points JOIN samplers USING (host)
)
WHERE gap_us > 3 * step
