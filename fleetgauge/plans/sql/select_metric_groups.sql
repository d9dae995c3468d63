SELECT host, ts,
    CASE WHEN list_contains(groups, 'cpu') THEN cpu_load_percent END AS cpu_load_percent,
    CASE WHEN list_contains(groups, 'ram') THEN ram_total_gb END AS ram_total_gb,
    CASE WHEN list_contains(groups, 'ram') THEN ram_used_gb END AS ram_used_gb,
    CASE WHEN list_contains(groups, 'ram') THEN ram_free_gb END AS ram_free_gb,
    CASE WHEN list_contains(groups, 'disk') THEN disk_total_gb END AS disk_total_gb,
    CASE WHEN list_contains(groups, 'disk') THEN disk_used_gb END AS disk_used_gb,
    CASE WHEN list_contains(groups, 'disk') THEN disk_free_gb END AS disk_free_gb,
    CASE WHEN list_contains(groups, 'net') THEN net_in_total_mb END AS net_in_total_mb,
    CASE WHEN list_contains(groups, 'net') THEN net_out_total_mb END AS net_out_total_mb
FROM (
    SELECT *, [trim(name) FOR name IN string_split(lower(coalesce(nullif(metric_groups, ''), 'cpu,ram,disk,net')), ',')]
        AS groups
    FROM shaped LEFT JOIN samplers USING (host)
)
