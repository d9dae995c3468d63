WITH RECURSIVE links AS (
    SELECT a.host AS here, b.host AS there
    FROM service_series a JOIN service_series b USING (service_name, slot)
    GROUP BY a.host, b.host
    HAVING count(*) >= 12 AND least(max(a.cpu) - min(a.cpu), max(b.cpu) - min(b.cpu)) >= 1e-9
        AND round(corr(a.cpu, b.cpu), 6) >= 0.6
), reach AS (
    SELECT host, service_name, host AS reached FROM service_series
    UNION
    SELECT host, service_name, there FROM reach JOIN links ON here = reached
)
SELECT host, service_name, min(reached) AS group_host, count(*) AS group_size FROM reach GROUP BY ALL
