SELECT host, hour_start, sum(overlap) / 1e6 AS covered_s,
    sum(in_mb * overlap / elapsed_us) AS in_mb, sum(out_mb * overlap / elapsed_us) AS out_mb
FROM (
    SELECT *, date_trunc('hour', prev_ts) + to_hours(step) AS hour_start,
        epoch_us(least(ts, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(prev_ts, hour_start)) AS overlap
    FROM increases, range(2) steps(step)
    WHERE elapsed_us <= 3600000000
)
WHERE overlap > 0
GROUP BY ALL
