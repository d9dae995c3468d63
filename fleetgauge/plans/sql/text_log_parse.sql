SELECT file_path, block_no, host, max(header_ts) AS ts,
    arg_min(value, line_no) FILTER (name = 'cpu_load_percent') AS cpu_load_percent,
    arg_min(value, line_no) FILTER (name = 'ram_total_gb') AS ram_total_gb,
    arg_min(value, line_no) FILTER (name = 'ram_used_gb') AS ram_used_gb,
    arg_min(value, line_no) FILTER (name = 'ram_free_gb') AS ram_free_gb,
    arg_min(value, line_no) FILTER (name = 'disk_total_gb') AS disk_total_gb,
    arg_min(value, line_no) FILTER (name = 'disk_used_gb') AS disk_used_gb,
    arg_min(value, line_no) FILTER (name = 'disk_free_gb') AS disk_free_gb,
    arg_min(value, line_no) FILTER (name = 'net_in_total_mb') AS net_in_total_mb,
    arg_min(value, line_no) FILTER (name = 'net_out_total_mb') AS net_out_total_mb
FROM (
    SELECT *, count(header_ts) OVER (PARTITION BY file_path ORDER BY line_no) AS block_no,
        regexp_extract(line, '^  (\w+) += -?\d+(\.\d+)?$', 1) AS name,
        try_cast(split_part(line, '= ', 2) AS DOUBLE) AS value
    FROM log_lines
)
WHERE block_no > 0
GROUP BY ALL
