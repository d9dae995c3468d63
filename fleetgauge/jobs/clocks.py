"""Correct clock skew by aligning sample timestamps with the server clock.

Hosts timestamp samples with their own clocks, so their series are misaligned, and a single fast clock
determines the window of the fleet-wide summary. A host's clock offset is estimated from the lag between
each sample's event time and its first arrival, using the median to stay robust to delayed samples.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    SECOND,
    floor_to,
    from_micros,
    duration_to_micros,
    to_micros,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.quantiles import nearest_rank, rank_values
from fleetgauge.operators.samples import filter_valid_times, with_time
from fleetgauge.schemas import METRICS
from fleetgauge.sources.tables import create_table
from fleetgauge.workspace import materialise

# Most of a host's lags are within a second of each other, so buckets must be narrow to split a high-volume host.
_LAG_BUCKET_US = SECOND // 100


def _get_first_arrivals(samples: DataFrame) -> DataFrame:
    """Return ``first_landed_at`` and the ingestion ``lag`` for each distinct host and event time."""
    arrivals = (
        filter_valid_times(samples)
        .groupBy("host", "us")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    return arrivals.withColumn("lag", to_micros("first_landed_at") - F.col("us"))


def _estimate_clock_offsets(arrivals: DataFrame) -> DataFrame:
    ranked = rank_values(arrivals, ["host"], "lag", floor_to("lag", _LAG_BUCKET_US))
    return ranked.groupBy("host").agg(nearest_rank("lag", 50).alias("offset_us"))


def correct_clock_skew(
    samples: DataFrame,
    early_tolerance: timedelta = timedelta(minutes=10),
    late_tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Add ``offset_us`` (the host's lower median lag), ``corrected_ts`` and ``repair_kind`` to every row.

    A sample that arrived at most ``early_tolerance`` before or ``late_tolerance`` after its event time
    plus the offset is 'shifted' by the offset. Any other is 'implausible' and uses its first arrival time,
    so redeliveries share a timestamp. A row without a valid timestamp, 'no_time', uses its own arrival time.

    The metrics are not shuffled as long as the offsets and implausible samples are small enough to broadcast.
    """
    arrivals = materialise(_get_first_arrivals(samples))
    offsets = materialise(_estimate_clock_offsets(arrivals))
    is_within_tolerance = (F.col("lag") - F.col("offset_us")).between(
        -duration_to_micros(early_tolerance), duration_to_micros(late_tolerance)
    )
    outliers = (
        lookup(arrivals, offsets, ["host"])
        .filter(~is_within_tolerance)
        .select("host", "us", "first_landed_at")
    )

    samples_with_offsets = lookup(
        with_time(samples).withColumn("us", to_micros("ts")), offsets, ["host"], "left"
    )
    shifted_ts = from_micros(F.col("us") + F.col("offset_us"))
    repair_kind = (
        F.when(F.isnull("ts"), "no_time")
        .when(F.isnull("first_landed_at"), "shifted")
        .otherwise("implausible")
    )
    return lookup(
        samples_with_offsets, materialise(outliers), ["host", "us"], "left"
    ).select(
        "host",
        "ts_text",
        *METRICS,
        "landed_at",
        "offset_us",
        F.coalesce("first_landed_at", shifted_ts, "landed_at").alias("corrected_ts"),
        repair_kind.alias("repair_kind"),
    )


def repair_clocks(samples: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`correct_clock_skew` to a new table, preserving the metrics and raw timestamp text."""
    return create_table(correct_clock_skew(samples), path)
