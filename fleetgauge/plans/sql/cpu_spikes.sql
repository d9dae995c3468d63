SELECT host, ts, cpu AS cpu_load_percent, count(*) OVER w AS baseline_count, avg(cpu) OVER w AS baseline_avg,
    greatest(stddev_pop(cpu) OVER w, 1) AS baseline_sd, (cpu - baseline_avg) / baseline_sd AS z_score
FROM cpu_points
WINDOW w AS (PARTITION BY host ORDER BY ts RANGE INTERVAL 60 MINUTE PRECEDING EXCLUDE CURRENT ROW)
QUALIFY baseline_count >= 10 AND round(abs(z_score), 6) > 4
