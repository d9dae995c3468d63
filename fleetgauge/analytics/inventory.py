"""Host inventory reports: liveness, sampling gaps and capacity history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import SECOND, from_micros, duration_to_micros
from fleetgauge.operators.measures import highest, tally
from fleetgauge.operators.ordered import aggregate_runs, with_previous
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.schemas import DEFAULT_INTERVAL_S
from fleetgauge.workspace import materialise


def find_sampling_gaps(
    samples: DataFrame, samplers: DataFrame, tolerated_intervals: int = 3
) -> DataFrame:
    """Return gaps longer than ``tolerated_intervals`` sampling intervals for each host in ``samplers``."""
    intervals = samplers.selectExpr(
        "host",
        f"if(interval_s > 0, interval_s, {DEFAULT_INTERVAL_S}) * {SECOND}L AS step",
    )
    sample_times = (
        filter_valid_times(samples.filter("host IS NOT NULL"))
        .select("host", "us")
        .distinct()
    )
    return (
        with_previous(sample_times, ["host"])
        .withColumn("gap_us", F.expr("us - prev_us"))
        # Intervals are at least one second. Pre-filtering on this bounds each host's join input by its time span.
        .filter(F.col("gap_us") > tolerated_intervals * SECOND)
        .join(intervals, "host")
        .filter(F.col("gap_us") > tolerated_intervals * F.col("step"))
        .select(
            "host",
            from_micros("prev_us").alias("gap_start"),
            from_micros("us").alias("gap_end"),
            "gap_us",
            F.expr("gap_us DIV step - 1 AS missed_count"),
        )
    )


def classify_host_states(
    samples: DataFrame,
    samplers: DataFrame,
    silent_after: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Classify each listed or reporting host as live, silent or never seen, as of the fleet's latest sample."""
    last_seen = materialise(
        filter_valid_times(samples).groupBy("host").agg(F.max("us").alias("last_us"))
    )
    silent_us = F.col("silent_us")
    state = (
        F.when(silent_us.isNull(), "never_seen")
        .when(silent_us < duration_to_micros(silent_after), "live")
        .otherwise("silent")
    )
    return (
        last_seen.join(
            samplers.select("host", F.lit(True).alias("listed")), "host", "full"
        )
        .select(
            "host",
            F.isnotnull("listed").alias("listed"),
            from_micros("last_us").alias("last_ts"),
            (last_seen.agg(F.max("last_us")).scalar() - F.col("last_us")).alias(
                "silent_us"
            ),
        )
        .withColumn("host_state", state)
    )


def build_capacity_history(samples: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each host's memory and disk capacity, with one version per change."""
    keys = ["host", "resource"]
    capacities = (
        filter_valid_times(samples)
        .groupBy("host", "us")
        .agg(F.max("ram_total_gb").alias("ram"), F.max("disk_total_gb").alias("disk"))
        .unpivot(["host", "us"], ["ram", "disk"], "resource", "size")
        .filter("size > 0")
    )
    measures = {"total_gb": highest("size"), "point_count": tally()}
    return aggregate_runs(
        capacities, keys, ["size"], F.expr("size != prev_size"), measures
    ).select(
        *keys,
        from_micros("first_us").alias("valid_from"),
        from_micros("next_us").alias("valid_to"),
        *measures,
    )
