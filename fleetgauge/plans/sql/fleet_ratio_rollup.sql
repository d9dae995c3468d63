SELECT CASE grouping(site, service_name) WHEN 0 THEN 'service' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain,
    site, service_name, count(DISTINCT [host]) AS host_count, count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM host_windows LEFT JOIN samplers USING (host)
GROUP BY ROLLUP (site, service_name)
HAVING count(*) > 0
