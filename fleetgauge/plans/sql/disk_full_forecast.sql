SELECT host, last_ts, point_count, free_gb, if(abs(slope) < 0.001, 0, slope) AS slope_gb_per_day,
    CASE WHEN slope_gb_per_day < 0 THEN free_gb / -slope END AS days_to_full
FROM (
    SELECT host, last_ts, count(*) AS point_count, arg_max(disk_free_gb, ts) AS free_gb,
        regr_slope(disk_free_gb, (epoch_us(ts) - epoch_us(last_ts)) / 86400e6) AS slope
    FROM (SELECT *, max(ts) OVER (PARTITION BY host) AS last_ts FROM points WHERE disk_free_gb >= 0)
    WHERE ts > last_ts - INTERVAL 48 HOUR
    GROUP BY ALL
)
WHERE point_count >= 10
