SELECT host, resource, count(*) AS value_count,
    list(value ORDER BY value)[ceil(0.5 * count(*))::BIGINT] AS p50_percent,
    list(value ORDER BY value)[ceil(0.95 * count(*))::BIGINT] AS p95_percent, max(value) AS max_percent
FROM (
    SELECT host, 'cpu' AS resource, cpu_load_percent AS value FROM samples WHERE cpu_load_percent BETWEEN 0 AND 100
    UNION ALL
    SELECT host, 'ram', 100 * ram_used_gb / ram_total_gb FROM samples
    WHERE ram_total_gb > 0 AND ram_used_gb BETWEEN 0 AND ram_total_gb
    UNION ALL
    SELECT host, 'disk', 100 * disk_used_gb / disk_total_gb FROM samples
    WHERE disk_total_gb > 0 AND disk_used_gb BETWEEN 0 AND disk_total_gb
)
GROUP BY host, resource
