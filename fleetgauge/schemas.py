"""Metric names, sampler defaults and input table schemas."""

# The sampler's metric groups and their fields, in fixed output order.
METRIC_GROUPS = {
    "cpu": ("cpu_load_percent",),
    "ram": ("ram_total_gb", "ram_used_gb", "ram_free_gb"),
    "disk": ("disk_total_gb", "disk_used_gb", "disk_free_gb"),
    "net": ("net_in_total_mb", "net_out_total_mb"),
}
METRICS = tuple(name for names in METRIC_GROUPS.values() for name in names)
(CPU,) = METRIC_GROUPS["cpu"]
NET_IN, NET_OUT = COUNTERS = METRIC_GROUPS["net"]
GAUGES = tuple(name for name in METRICS if name not in COUNTERS)

# Defaults for null sampler settings.
DEFAULT_INTERVAL_S = 5
DEFAULT_TOPIC = "system-metrics"
STDOUT = "stdout"

METRIC_FIELDS_DDL = ", ".join(f"{name} DOUBLE" for name in METRICS)
SUMMARY_FIELDS_DDL = (
    "window_start_ts TIMESTAMP_NTZ, window_end_ts TIMESTAMP_NTZ, "
    "points_count BIGINT, avg_ratio_in_out DOUBLE"
)

TABLE_SCHEMAS = {
    "raw_metrics": f"host STRING, ts_text STRING, {METRIC_FIELDS_DDL}, landed_at TIMESTAMP_NTZ",
    "readings": (
        "host STRING, ts TIMESTAMP_NTZ, cpu_percent DOUBLE, "
        "ram_total_bytes BIGINT, ram_used_bytes BIGINT, ram_available_bytes BIGINT, "
        "disk_total_bytes BIGINT, disk_used_bytes BIGINT, disk_free_bytes BIGINT, "
        "bytes_recv BIGINT, bytes_sent BIGINT"
    ),
    "metric_messages": (
        "topic STRING, msg_partition BIGINT, msg_offset BIGINT, broker_ts TIMESTAMP_NTZ, "
        "host STRING, msg_value BINARY"
    ),
    "staged_files": "file_path STRING, host STRING, modified_at TIMESTAMP_NTZ, file_text STRING",
    "log_files": "file_path STRING, host STRING, file_text STRING",
    "warehouse_files": "file_path STRING, host STRING, file_text STRING",
    "samplers": (
        "host STRING, service_name STRING, site STRING, host_role STRING, metric_groups STRING, "
        "interval_s INT, log_output STRING, kafka_enabled BOOLEAN, kafka_topic STRING"
    ),
    "job_runs": "run_id BIGINT, host STRING, run_at TIMESTAMP_NTZ",
    "incidents": (
        "incident_id BIGINT, host STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "incident_kind STRING"
    ),
    "alert_rules": (
        "rule_id BIGINT, host_role STRING, metric_name STRING, fires_above BOOLEAN, "
        "threshold DOUBLE, hold_s INT"
    ),
}
