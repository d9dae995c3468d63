SELECT coalesce(p.host, w.host) AS host, coalesce(p.ts, w.ts) AS ts,
    coalesce(w.cpu_load_percent, p.cpu_load_percent) AS cpu_load_percent,
    coalesce(w.ram_total_gb, p.ram_total_gb) AS ram_total_gb,
    coalesce(w.ram_used_gb, p.ram_used_gb) AS ram_used_gb,
    coalesce(w.ram_free_gb, p.ram_free_gb) AS ram_free_gb,
    coalesce(w.disk_total_gb, p.disk_total_gb) AS disk_total_gb,
    coalesce(w.disk_used_gb, p.disk_used_gb) AS disk_used_gb,
    coalesce(w.disk_free_gb, p.disk_free_gb) AS disk_free_gb,
    coalesce(w.net_in_total_mb, p.net_in_total_mb) AS net_in_total_mb,
    coalesce(w.net_out_total_mb, p.net_out_total_mb) AS net_out_total_mb,
    CASE WHEN p.ts IS NULL THEN 'inserted' WHEN coalesce(
        nullif(w.cpu_load_percent, p.cpu_load_percent),
        nullif(w.ram_total_gb, p.ram_total_gb),
        nullif(w.ram_used_gb, p.ram_used_gb),
        nullif(w.ram_free_gb, p.ram_free_gb),
        nullif(w.disk_total_gb, p.disk_total_gb),
        nullif(w.disk_used_gb, p.disk_used_gb),
        nullif(w.disk_free_gb, p.disk_free_gb),
        nullif(w.net_in_total_mb, p.net_in_total_mb),
        nullif(w.net_out_total_mb, p.net_out_total_mb)
    ) IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
FROM points p FULL JOIN (
    SELECT * FROM decoded WHERE topic = 'system-metrics' AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY host, ts ORDER BY broker_ts DESC, msg_partition DESC, msg_offset DESC)
) w ON w.host IS NOT DISTINCT FROM p.host AND w.ts = p.ts
