SELECT host, resource, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start,
    count(*) AS value_count, min(value) AS min_percent, max(value) AS max_percent
FROM (
    SELECT host, ts, 'cpu' AS resource, cpu_percent AS value FROM readings
    UNION ALL
    SELECT host, ts, 'ram', 100 * ram_used_bytes::DOUBLE / ram_total_bytes FROM readings WHERE ram_total_bytes > 0
    UNION ALL
    SELECT host, ts, 'disk', 100 * disk_used_bytes::DOUBLE / disk_total_bytes FROM readings WHERE disk_total_bytes > 0
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING min_percent > 90
