-- Terms that the other files share. Each is written in the plainest way, without regard to scale.
WITH all_samples AS (
    SELECT *, net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            AND ts_text NOT LIKE '0000%' THEN try_cast(ts_text AS TIMESTAMP) END AS ts
    FROM raw_metrics
), samples AS (
    SELECT * FROM all_samples WHERE ts IS NOT NULL
), fleet_window AS (
    SELECT * FROM samples QUALIFY ts > max(ts) OVER () - INTERVAL 10 MINUTE
), host_windows AS (
    SELECT * FROM samples QUALIFY ts > max(ts) OVER (PARTITION BY host) - INTERVAL 10 MINUTE
), points AS (
    SELECT host, ts, max(COLUMNS('^(cpu|ram|disk|net)_')) FROM samples GROUP BY host, ts
), cpu_points AS (
    SELECT host, ts, cpu_load_percent AS cpu,
        lag(ts) OVER w AS prev_ts, lag(cpu_load_percent) OVER w AS prev_cpu
    FROM points WHERE cpu_load_percent IS NOT NULL
    WINDOW w AS (PARTITION BY host ORDER BY ts)
), net_points AS (
    SELECT host, ts, net_in_total_mb, net_out_total_mb, lag(ts) OVER w AS prev_ts,
        net_in_total_mb - lag(net_in_total_mb) OVER w AS in_step,
        net_out_total_mb - lag(net_out_total_mb) OVER w AS out_step
    FROM points WHERE net_in_total_mb IS NOT NULL AND net_out_total_mb IS NOT NULL
    WINDOW w AS (PARTITION BY host ORDER BY ts)
), increases AS (
    SELECT host, ts, prev_ts, epoch_us(ts) - epoch_us(prev_ts) AS elapsed_us,
        in_step < 0 OR out_step < 0 AS rebooted,
        if(rebooted, net_in_total_mb, in_step) AS in_mb, if(rebooted, net_out_total_mb, out_step) AS out_mb
    FROM net_points WHERE prev_ts IS NOT NULL
), run_anchors AS (
    SELECT run_id, r.host, run_at, max(ts) AS anchor
    FROM job_runs r JOIN samples s ON s.host IS NOT DISTINCT FROM r.host AND landed_at <= run_at
    GROUP BY ALL
), service_series AS (
    SELECT host, service_name, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, avg(cpu_load_percent) AS cpu
    FROM samples JOIN samplers USING (host)
    WHERE service_name IS NOT NULL AND cpu_load_percent IS NOT NULL
    GROUP BY ALL
), shaped AS (
    SELECT host, ts, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts_text,
        cpu_percent AS cpu_load_percent,
        round_even(ram_total_bytes / 2 ** 30, 2) AS ram_total_gb,
        round_even(ram_used_bytes / 2 ** 30, 2) AS ram_used_gb,
        round_even(ram_available_bytes / 2 ** 30, 2) AS ram_free_gb,
        round_even(disk_total_bytes / 2 ** 30, 2) AS disk_total_gb,
        round_even(disk_used_bytes / 2 ** 30, 2) AS disk_used_gb,
        round_even(disk_free_bytes / 2 ** 30, 2) AS disk_free_gb,
        round_even(bytes_recv / 2 ** 20, 2) AS net_in_total_mb,
        round_even(bytes_sent / 2 ** 20, 2) AS net_out_total_mb
    FROM readings
), blocks AS (
    SELECT host, ts, concat_ws(chr(10), strftime(ts, '[%Y-%m-%d %H:%M:%S]'),
        '  cpu_load_percent = ' || cpu_load_percent,
        '  ram_total_gb    = ' || ram_total_gb,
        '  ram_used_gb     = ' || ram_used_gb,
        '  ram_free_gb     = ' || ram_free_gb,
        '  disk_total_gb   = ' || disk_total_gb,
        '  disk_used_gb    = ' || disk_used_gb,
        '  disk_free_gb    = ' || disk_free_gb,
        '  net_in_total_mb = ' || net_in_total_mb,
        '  net_out_total_mb = ' || net_out_total_mb) AS log_block
    FROM shaped
), encoded AS (
    SELECT origin, host, ts, concat_ws(', ',
        '{"timestamp": "' || replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '"',
        '"cpu_load_percent": ' || cpu_load_percent,
        '"ram_total_gb": ' || ram_total_gb,
        '"ram_used_gb": ' || ram_used_gb,
        '"ram_free_gb": ' || ram_free_gb,
        '"disk_total_gb": ' || disk_total_gb,
        '"disk_used_gb": ' || disk_used_gb,
        '"disk_free_gb": ' || disk_free_gb,
        '"net_in_total_mb": ' || net_in_total_mb,
        '"net_out_total_mb": ' || net_out_total_mb) || '}' AS message
    FROM (SELECT 'readings' AS origin, * FROM shaped UNION ALL BY NAME SELECT 'table' AS origin, * FROM samples)
), records AS (
    SELECT DISTINCT * FROM metric_messages
), documents_in AS (
    SELECT *, CASE WHEN json_valid(message) THEN message END AS doc
    FROM (
        SELECT *, try(decode(msg_value)) AS message FROM records
        UNION ALL BY NAME
        SELECT file_path, host, unnest(string_split(file_text, chr(10))) AS message
        FROM staged_files WHERE ends_with(file_path, '.json')
    )
), decoded AS (
    SELECT * EXCLUDE (doc, message), doc ->> 'timestamp' AS ts_text,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            AND ts_text NOT LIKE '0000%' THEN try_cast(ts_text AS TIMESTAMP) END AS ts,
        try_cast(doc ->> 'cpu_load_percent' AS DOUBLE) AS cpu_load_percent,
        try_cast(doc ->> 'ram_total_gb' AS DOUBLE) AS ram_total_gb,
        try_cast(doc ->> 'ram_used_gb' AS DOUBLE) AS ram_used_gb,
        try_cast(doc ->> 'ram_free_gb' AS DOUBLE) AS ram_free_gb,
        try_cast(doc ->> 'disk_total_gb' AS DOUBLE) AS disk_total_gb,
        try_cast(doc ->> 'disk_used_gb' AS DOUBLE) AS disk_used_gb,
        try_cast(doc ->> 'disk_free_gb' AS DOUBLE) AS disk_free_gb,
        try_cast(doc ->> 'net_in_total_mb' AS DOUBLE) AS net_in_total_mb,
        try_cast(doc ->> 'net_out_total_mb' AS DOUBLE) AS net_out_total_mb
    FROM documents_in
    WHERE json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, 'timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
        AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], json_type(doc, [
            'cpu_load_percent', 'ram_total_gb', 'ram_used_gb', 'ram_free_gb',
            'disk_total_gb', 'disk_used_gb', 'disk_free_gb', 'net_in_total_mb', 'net_out_total_mb']))
), warehouse_lines AS (
    SELECT file_path, host, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line FROM warehouse_files
), warehouse_samples AS (
    SELECT file_path, host, nullif(nullif(fields[1], ''), '\N') AS ts_text,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            AND ts_text NOT LIKE '0000%' THEN try_cast(ts_text AS TIMESTAMP) END AS ts,
        try_cast(fields[2] AS DOUBLE) AS cpu_load_percent,
        try_cast(fields[3] AS DOUBLE) AS ram_total_gb,
        try_cast(fields[4] AS DOUBLE) AS ram_used_gb,
        try_cast(fields[5] AS DOUBLE) AS ram_free_gb,
        try_cast(fields[6] AS DOUBLE) AS disk_total_gb,
        try_cast(fields[7] AS DOUBLE) AS disk_used_gb,
        try_cast(fields[8] AS DOUBLE) AS disk_free_gb,
        try_cast(fields[9] AS DOUBLE) AS net_in_total_mb,
        try_cast(fields[10] AS DOUBLE) AS net_out_total_mb
    FROM (SELECT *, string_split(line, chr(1)) AS fields FROM warehouse_lines WHERE line != '')
), log_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d\]')
        THEN try_cast(line[2:20] AS TIMESTAMP) END AS header_ts
    FROM (
        SELECT file_path, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM log_files)
    )
)
