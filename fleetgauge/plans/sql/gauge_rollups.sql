SELECT grain, host, time_bucket(to_minutes(minutes), ts) AS period_start, metric_name,
    count(*) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM samples UNPIVOT (value FOR metric_name IN (cpu_load_percent, ram_used_gb, disk_used_gb)),
    (VALUES ('10m', 10), ('1h', 60), ('1d', 1440)) grains(grain, minutes)
GROUP BY ALL
