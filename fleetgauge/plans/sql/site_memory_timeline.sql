SELECT site, tick_ts, count(*) AS host_count, sum(ram_total_gb) AS ram_total_gb, sum(ram_used_gb) AS ram_used_gb
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) + to_minutes(10 * step) AS tick_ts
    FROM points, range(4) steps(step)
    WHERE ram_total_gb + ram_used_gb IS NOT NULL AND ts <= tick_ts AND ts > tick_ts - INTERVAL 30 MINUTE
    QUALIFY ts = max(ts) OVER (PARTITION BY host, tick_ts)
) LEFT JOIN samplers USING (host)
GROUP BY ALL
