SELECT incident_id, i.host, incident_kind,
    count(*) FILTER (ts < started_at) AS before_count, count(*) FILTER (ts >= started_at) AS during_count,
    avg(cpu_load_percent) FILTER (ts < started_at) AS before_cpu,
    avg(cpu_load_percent) FILTER (ts >= started_at) AS during_cpu,
    min(ram_free_gb) FILTER (ts < started_at) AS before_ram_free,
    min(ram_free_gb) FILTER (ts >= started_at) AS during_ram_free,
    min(disk_free_gb) FILTER (ts < started_at) AS before_disk_free,
    min(disk_free_gb) FILTER (ts >= started_at) AS during_disk_free
FROM incidents i LEFT JOIN samples s
    ON s.host = i.host AND ts >= started_at - INTERVAL 1 HOUR
    AND ts < greatest(started_at, coalesce(ended_at, TIMESTAMP 'infinity'))
GROUP BY ALL
