SELECT *, median(host_cpu) OVER w AS median_cpu, count(*) OVER w AS peer_count
FROM (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_start, service_name, avg(cpu_load_percent) AS host_cpu
    FROM samples JOIN samplers USING (host)
    WHERE service_name IS NOT NULL AND cpu_load_percent IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY service_name, slot_start)
QUALIFY peer_count >= 3 AND round(abs(host_cpu - median_cpu), 6) > 40
