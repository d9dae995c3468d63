SELECT host, ts AS minute_ts, cpu AS cpu_load_percent, false AS interpolated
FROM cpu_points WHERE ts = date_trunc('minute', ts)
UNION ALL
SELECT host, date_trunc('minute', prev_ts) + to_minutes(step) AS tick,
    prev_cpu + (cpu - prev_cpu) * (epoch_us(tick) - epoch_us(prev_ts)) / (epoch_us(ts) - epoch_us(prev_ts)), true
FROM cpu_points, range(1, 12) steps(step)
WHERE tick < ts AND ts <= prev_ts + INTERVAL 10 MINUTE
