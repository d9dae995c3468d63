"""The trailing window that ends at the latest sample: ``anchor - length < ts <= anchor``.

The anchor is based on event time rather than wall-clock time, so results are reproducible.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import duration_to_micros
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.samples import filter_time_range, with_time
from fleetgauge.workspace import materialise

TEN_MINUTES = timedelta(minutes=10)


def window_lower_bound(anchor: Column, length: timedelta) -> Column:
    """Return the exclusive lower bound of the window ending at ``anchor``."""
    return anchor - F.expr(f"INTERVAL {duration_to_micros(length)} MICROSECONDS")


def latest_sample_time(samples: DataFrame) -> Column:
    """Return the latest ``ts`` as a scalar subquery, reading only the latest ``sample_date`` if that column exists."""
    if "sample_date" in samples.columns:
        samples = samples.filter(
            F.col("sample_date") == samples.agg(F.max("sample_date")).scalar()
        )
    return with_time(samples).agg(F.max("ts")).scalar()


def _prune_to_window_dates(
    samples: DataFrame, anchors: DataFrame, length: timedelta
) -> DataFrame:
    """Filter samples to the dates that overlap any window, to avoid reading or parsing the rest."""
    if "ts" in samples.columns and "sample_date" not in samples.columns:
        return samples
    date_range = F.sequence(
        window_lower_bound(F.col("anchor_ts"), length).cast("date"),
        F.col("anchor_ts").cast("date"),
    )
    dates = [
        day
        for (day,) in anchors.select(F.explode(date_range.cast("array<string>")))
        .distinct()
        .collect()
    ]
    if "sample_date" in samples.columns:
        return samples.filter(F.col("sample_date").cast("string").isin(dates))
    ts_text = F.col("ts_text")
    return samples.filter(
        (ts_text >= min(dates, default=""))
        & F.left(ts_text, F.lit(len("YYYY-MM-DD"))).isin(dates)
    )


def filter_latest_window(
    samples: DataFrame, keys: Sequence[str] = (), length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return the samples in the latest window of each series, with ``ts`` and ``anchor_ts`` added.

    Without ``keys``, all samples form one series and the anchor is a subquery pushed down to the scan.
    With ``keys``, the anchors are joined in, which avoids shuffling the samples if the anchors can be broadcast.
    """
    if not keys:
        anchor = latest_sample_time(samples)
        return filter_time_range(
            samples, window_lower_bound(anchor, length), anchor
        ).withColumn("anchor_ts", anchor)
    valid_samples = with_time(samples).filter("ts IS NOT NULL")
    anchors = materialise(
        valid_samples.groupBy(*keys).agg(
            F.max("ts").alias("anchor_ts"), F.count("*").alias("row_count")
        )
    )
    candidates = with_time(_prune_to_window_dates(samples, anchors, length)).filter(
        "ts IS NOT NULL"
    )
    joined = lookup(candidates, anchors.drop("row_count"), keys, counts=anchors)
    return joined.filter(F.col("ts") > window_lower_bound(F.col("anchor_ts"), length))
