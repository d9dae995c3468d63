"""Transformations that convert operating-system readings and JSON messages to samples.

All of them are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import evaluate_once
from fleetgauge.functions.messages import (
    is_blank,
    is_well_formed,
    message_fields,
    parse_message,
)
from fleetgauge.functions.times import time_text
from fleetgauge.functions.units import bytes_to_gb, bytes_to_mb
from fleetgauge.schemas import METRIC_GROUPS, METRICS

# Each metric's source column and unit conversion. Free memory is what the OS reports as available.
_METRIC_SOURCES = {
    "cpu_load_percent": ("cpu_percent", F.col),
    "ram_total_gb": ("ram_total_bytes", bytes_to_gb),
    "ram_used_gb": ("ram_used_bytes", bytes_to_gb),
    "ram_free_gb": ("ram_available_bytes", bytes_to_gb),
    "disk_total_gb": ("disk_total_bytes", bytes_to_gb),
    "disk_used_gb": ("disk_used_bytes", bytes_to_gb),
    "disk_free_gb": ("disk_free_bytes", bytes_to_gb),
    "net_in_total_mb": ("bytes_recv", bytes_to_mb),
    "net_out_total_mb": ("bytes_sent", bytes_to_mb),
}


def resolve_metrics(groups: str | None) -> list[str]:
    """Return the metrics of the comma-separated ``groups`` in canonical order, or all metrics if none are given.

    Case, surrounding whitespace, duplicates and unknown group names are ignored.
    """
    if not groups:
        return list(METRICS)
    requested_groups = set(map(str.strip, groups.lower().split(",")))
    return [
        name
        for group, names in METRIC_GROUPS.items()
        if group in requested_groups
        for name in names
    ]


def shape(readings: DataFrame, groups: str | None = None) -> DataFrame:
    """Convert readings to samples with ``host``, ``ts`` and the metrics of the selected groups.

    If the readings have no ``ts`` column, the local processing time is used.
    """
    ts = F.col("ts") if "ts" in readings.columns else F.localtimestamp().alias("ts")
    selected = resolve_metrics(groups)
    metrics = [
        convert(source).alias(name)
        for name, (source, convert) in _METRIC_SOURCES.items()
        if name in selected
    ]
    return readings.select("host", ts, *metrics)


def to_wire_format(samples: DataFrame) -> DataFrame:
    """Replace ``ts`` with ``ts_text``, the timestamp in the string format that samplers send."""
    return samples.withColumn("ts", time_text("ts")).withColumnRenamed("ts", "ts_text")


def mask_groups(samples: DataFrame, groups_col: str = "metric_groups") -> DataFrame:
    """Set metrics to null unless the row's ``groups_col`` lists their group. A null or empty list enables all."""
    group_list = F.coalesce(groups_col, F.lit(""))
    masked_metrics = {}
    for group, names in METRIC_GROUPS.items():
        is_enabled = (group_list == "") | group_list.rlike(
            rf"(?iU)(?:^|,)\s*{group}\s*(?:,|\z)"
        )
        masked_metrics.update({name: F.when(is_enabled, F.col(name)) for name in names})
    return samples.withColumns(masked_metrics)


def decode(records: DataFrame, message_col: str) -> DataFrame:
    """Parse the JSON in ``message_col`` and add ``ts_text``, the nine metrics and ``reason``.

    ``reason`` is null for a well-formed message. Otherwise it is 'empty' or 'malformed', and the
    values of the other new columns are undefined.
    """
    parsed = F.col("_parsed")
    rejection_reason = F.when(is_blank(message_col), "empty").otherwise("malformed")
    return (
        records.withColumn("_parsed", evaluate_once(parse_message(message_col)))
        .withColumns(
            {
                **message_fields(parsed),
                "reason": F.when(~is_well_formed(parsed), rejection_reason),
            }
        )
        .drop("_parsed")
    )


def filter_well_formed(decoded: DataFrame) -> DataFrame:
    """Return the well-formed rows from the output of :func:`decode`."""
    return decoded.filter("reason IS NULL")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows that :func:`decode` flagged as empty or malformed."""
    return decoded.filter("reason IS NOT NULL")
