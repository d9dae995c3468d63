"""Backtesting of alert rules against operator-recorded incidents.

A busy host has many alerts and incidents, so joining them would be expensive. Instead, they are unioned
into one timeline per rule and host. A forward scan checks whether an incident is open at each
alerting point, and a backward scan finds the next alerting point for each incident.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.alerts import find_alerting_points
from fleetgauge.analytics.incidents import with_span
from fleetgauge.functions.times import SECOND
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.measures import highest, lowest
from fleetgauge.operators.ordered import with_running_aggregates
from fleetgauge.workspace import materialise

_SERIES_KEYS = ("rule_id", "host")
_COUNT_COLUMNS = ["alert_count", "false_count", "incident_count", "caught_count"]


def _get_covered_incident_spans(
    incidents: DataFrame, samplers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the distinct incident spans on each rule's hosts, with their record counts in ``entries``."""
    spans = (
        with_span(incidents)
        .filter("end_us > start_us")
        .groupBy("host", "start_us", "end_us")
        .count()
    )
    spans_with_role = lookup(
        spans, samplers.select("host", "host_role"), ["host"], "left"
    )
    role_or_wildcard = F.explode(F.array_distinct(F.array("host_role", F.lit(None))))
    covered_spans = lookup(
        spans_with_role.withColumn("host_role", role_or_wildcard), rules, ["host_role"]
    )
    return covered_spans.select(
        *_SERIES_KEYS, "start_us", "end_us", F.col("count").alias("entries")
    )


def _count_alerts(timeline: DataFrame) -> DataFrame:
    return (
        with_running_aggregates(
            timeline, _SERIES_KEYS, {"open_until": highest("end_us")}, "position"
        )
        .filter("us IS NOT NULL")
        .groupBy(*_SERIES_KEYS, "first_us")
        .agg(F.count_if(F.expr("us < open_until")).alias("points_in_incidents"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(F.expr("points_in_incidents = 0")).alias("false_count"),
        )
    )


def _summarise_detections(timeline: DataFrame) -> DataFrame:
    reversed_timeline = timeline.withColumn("position", -F.col("position"))
    detected_entries = F.when(F.expr("next_us < end_us"), F.col("entries"))
    delay_s = F.expr("next_us - start_us") / SECOND
    return (
        with_running_aggregates(
            reversed_timeline, _SERIES_KEYS, {"next_us": lowest("us")}, "position"
        )
        .filter("start_us IS NOT NULL")
        .groupBy("rule_id")
        .agg(
            F.sum("entries").alias("incident_count"),
            F.sum(detected_entries).alias("caught_count"),
            (F.sum(detected_entries * delay_s) / F.sum(detected_entries)).alias(
                "avg_delay_s"
            ),
        )
    )


def backtest_rules(
    samples: DataFrame, samplers: DataFrame, rules: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return each rule's alert, false positive, incident and detection counts, and its mean time to detect.

    An alert detects any incident on its host that contains one of its points, regardless of incident
    type. An alert that detects none is a false positive. Incidents span ``[start, end)`` and count once
    per record. Those with a non-positive duration are ignored, and open incidents extend indefinitely.
    """
    # Double the timestamps to break ties: an incident sorts before an alerting point at its start time.
    points = find_alerting_points(samples, samplers, rules).withColumn(
        "position", 2 * F.col("us") + 1
    )
    spans = _get_covered_incident_spans(incidents, samplers, rules).withColumn(
        "position", 2 * F.col("start_us")
    )
    timeline = materialise(points.unionByName(spans, allowMissingColumns=True))
    alert_counts = rules.select("rule_id").join(
        _count_alerts(timeline), "rule_id", "left"
    )
    return alert_counts.join(_summarise_detections(timeline), "rule_id", "left").fillna(
        0, _COUNT_COLUMNS
    )
