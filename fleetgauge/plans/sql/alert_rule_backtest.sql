WITH judged AS (
    SELECT rule_id, hold_s, host, ts, if(fires_above, value > threshold, value < threshold) AS breach,
        ts > lag(ts) OVER (PARTITION BY rule_id, host ORDER BY ts) + INTERVAL 10 MINUTE AS after_gap
    FROM points UNPIVOT (value FOR metric IN (cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb,
        disk_total_gb, disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb))
    LEFT JOIN samplers s USING (host)
    JOIN alert_rules r ON metric = metric_name AND (r.host_role IS NULL OR r.host_role = s.host_role)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap OR NOT breach) OVER (PARTITION BY rule_id, host ORDER BY ts) AS run FROM judged
), alerting AS (
    SELECT * FROM numbered WHERE breach
    QUALIFY ts >= min(ts) OVER (PARTITION BY rule_id, host, run) + to_seconds(hold_s)
), covered AS (
    SELECT rule_id, incident_id, host, started_at, coalesce(ended_at, TIMESTAMP 'infinity') AS closed_at
    FROM incidents LEFT JOIN samplers s USING (host)
    JOIN alert_rules r ON r.host_role IS NULL OR r.host_role = s.host_role
    WHERE ended_at IS NULL OR ended_at > started_at
), alerts AS (
    SELECT a.rule_id, count(incident_id) = 0 AS is_false
    FROM alerting a LEFT JOIN covered c
        ON c.rule_id = a.rule_id AND c.host = a.host AND ts >= started_at AND ts < closed_at
    GROUP BY a.rule_id, a.host, run
), delays AS (
    SELECT c.rule_id, (epoch_us(min(ts)) - epoch_us(started_at)) / 1e6 AS delay_s
    FROM covered c LEFT JOIN alerting a
        ON c.rule_id = a.rule_id AND c.host = a.host AND ts >= started_at AND ts < closed_at
    GROUP BY c.rule_id, incident_id, started_at
)
SELECT rule_id,
    (SELECT count(*) FROM alerts WHERE rule_id = r.rule_id) AS alert_count,
    (SELECT count(*) FROM alerts WHERE rule_id = r.rule_id AND is_false) AS false_count,
    (SELECT count(*) FROM delays WHERE rule_id = r.rule_id) AS incident_count,
    (SELECT count(delay_s) FROM delays WHERE rule_id = r.rule_id) AS caught_count,
    (SELECT avg(delay_s) FROM delays WHERE rule_id = r.rule_id) AS avg_delay_s
FROM alert_rules r
