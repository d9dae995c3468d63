"""Plans for anomaly detection, incident analysis and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import (
    alerts,
    backtest,
    incidents,
    peers,
    pools,
    segments,
    traffic,
)
from fleetgauge.models import anomaly, clusters, detector, forecasts, roles
from fleetgauge.sources.tables import create_table, load
from fleetgauge.workspace import materialise, new_scratch_path


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained breaches of the alert rules. Rules with an unknown metric are printed and skipped."""
    rules = load(spark, data_dir, "alert_rules")
    for rule in alerts.find_unknown_metric_rules(rules).collect():
        print(
            f"Rule {rule.rule_id} is skipped: there is no metric {rule.metric_name!r}"
        )
    return alerts.find_sustained_breaches(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers"), rules
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule on recorded incidents, reporting false alarms, detections and time to detect."""
    table_names = ("raw_metrics", "samplers", "alert_rules", "incidents")
    return backtest.backtest_rules(
        *[load(spark, data_dir, name) for name in table_names]
    )


def traffic_ratio_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time slots in which a host's traffic ratio deviated sharply from its baseline."""
    return traffic.detect_ratio_shifts(load(spark, data_dir, "raw_metrics"))


def cpu_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CPU spikes relative to the preceding hour."""
    return alerts.detect_cpu_spikes(load(spark, data_dir, "raw_metrics"))


def cpu_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's history into segments of steady CPU load."""
    return segments.find_steady_cpu_segments(load(spark, data_dir, "raw_metrics"))


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts whose load is an outlier within their service."""
    return peers.find_peer_outliers(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def host_service_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each host's load and that of the rest of its service."""
    return peers.compute_service_correlation(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def correlated_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of hosts with correlated load."""
    return pools.find_load_sharing_groups(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a host's metrics during each incident with those of the preceding hour."""
    return incidents.impact(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "incidents")
    )


def incident_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most likely causes of each incident."""
    return incidents.rank_causes(
        *[
            load(spark, data_dir, name)
            for name in ("raw_metrics", "incidents", "samplers")
        ]
    )


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hosts into five clusters by resource usage."""
    return clusters.cluster_hosts(load(spark, data_dir, "raw_metrics"))


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each host's disk will be full."""
    return forecasts.fit_disk_trends(load(spark, data_dir, "raw_metrics"))


def sample_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-host models, then score each data point by its distance from the host's baseline."""
    vectors = materialise(
        anomaly.build_usage_vectors(load(spark, data_dir, "raw_metrics"))
    )
    models = create_table(
        anomaly.fit_host_models(vectors), new_scratch_path(spark, "usage-models")
    )
    return anomaly.score_vectors(vectors, models)


def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast hourly load for the latest day, training on the preceding days."""
    return forecasts.backtest_load_forecast(
        load(spark, data_dir, "raw_metrics"), new_scratch_path(spark, "load-models")
    )


def incident_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident risk for each time slot of the latest day, training on the preceding days."""
    samples = load(spark, data_dir, "raw_metrics")
    recorded_incidents = load(spark, data_dir, "incidents")
    return detector.backtest_detector(
        samples, recorded_incidents, new_scratch_path(spark, "detector")
    )


def host_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's role from its metrics."""
    samples = load(spark, data_dir, "raw_metrics")
    samplers = load(spark, data_dir, "samplers")
    return roles.predict_roles(samples, samplers, new_scratch_path(spark, "role-model"))
