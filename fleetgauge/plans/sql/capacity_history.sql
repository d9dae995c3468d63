WITH sizes AS (
    SELECT host, resource, ts, total_gb,
        total_gb IS DISTINCT FROM lag(total_gb) OVER (PARTITION BY host, resource ORDER BY ts) AS changed
    FROM points UNPIVOT (total_gb FOR resource IN (ram_total_gb AS ram, disk_total_gb AS disk))
    WHERE total_gb > 0
)
SELECT host, resource, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY host, resource ORDER BY version) AS valid_to, total_gb, count(*) AS point_count
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY host, resource ORDER BY ts) AS version FROM sizes)
GROUP BY host, resource, version, total_gb
