WITH judged AS (
    SELECT rule_id, fires_above, hold_s, host, ts, value,
        if(fires_above, value > threshold, value < threshold) AS breach,
        ts > lag(ts) OVER (PARTITION BY rule_id, host ORDER BY ts) + INTERVAL 10 MINUTE AS after_gap
    FROM points UNPIVOT (value FOR metric IN (cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb,
        disk_total_gb, disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb))
    LEFT JOIN samplers s USING (host)
    JOIN alert_rules r ON metric = metric_name AND (r.host_role IS NULL OR r.host_role = s.host_role)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap OR NOT breach) OVER (PARTITION BY rule_id, host ORDER BY ts) AS run FROM judged
)
SELECT rule_id, host, first_ts, max(ts) AS last_ts, min(ts) FILTER (ts >= first_ts + to_seconds(hold_s)) AS fired_at,
    count(*) AS point_count, if(fires_above, max(value), min(value)) AS worst_value
FROM (SELECT *, min(ts) OVER (PARTITION BY rule_id, host, run) AS first_ts FROM numbered WHERE breach)
GROUP BY rule_id, fires_above, host, first_ts
HAVING fired_at IS NOT NULL
