SELECT host, service_name, count(*) AS shared_slots,
    CASE WHEN least(max(cpu) - min(cpu), max(rest) - min(rest)) >= 1e-9 THEN corr(cpu, rest) END AS correlation
FROM (
    SELECT a.host, service_name, slot, a.cpu, avg(b.cpu) AS rest
    FROM service_series a JOIN service_series b USING (service_name, slot)
    WHERE a.host != b.host
    GROUP BY ALL
)
GROUP BY host, service_name
HAVING shared_slots >= 12
