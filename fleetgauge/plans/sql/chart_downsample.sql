SELECT host, ts, cpu AS cpu_load_percent,
    row_number() OVER (w ORDER BY ts) = 1 AS is_first, row_number() OVER (w ORDER BY ts DESC) = 1 AS is_last,
    row_number() OVER (w ORDER BY cpu, ts) = 1 AS is_min, row_number() OVER (w ORDER BY cpu DESC, ts) = 1 AS is_max
FROM cpu_points
WINDOW w AS (PARTITION BY host, date_trunc('hour', ts))
QUALIFY is_first OR is_last OR is_min OR is_max
