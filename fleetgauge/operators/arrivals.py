"""Operators that process samples by arrival (landing) time rather than event time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, floor_to, to_micros
from fleetgauge.operators.measures import highest
from fleetgauge.operators.ordered import with_running_aggregates
from fleetgauge.operators.samples import filter_valid_times

ARRIVAL_KEYS = ("host", "landed_us")

_SLOT_WIDTH_US = 10 * MINUTE


def get_landed_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a valid event time, adding ``ts``, ``us`` and ``landed_us``."""
    return filter_valid_times(samples).withColumn("landed_us", to_micros("landed_at"))


def arrival_anchors(df: DataFrame) -> DataFrame:
    """Aggregate to one row per arrival (host and ``landed_us``), with its ``row_count``.

    ``oldest_us`` and ``newest_us`` are the arrival's event-time range. ``anchor_us`` is the high-water mark:
    the maximum event time over the host's strictly earlier arrivals, or null for its first arrival.
    """
    arrivals = df.groupBy(*ARRIVAL_KEYS).agg(
        F.count("*").alias("row_count"),
        F.min("us").alias("oldest_us"),
        F.max("us").alias("newest_us"),
    )
    return with_running_aggregates(
        arrivals,
        ["host"],
        {"anchor_us": highest("newest_us")},
        "landed_us",
        include_current=False,
    )


def slot_key(landed_us_col: str = "landed_us") -> Column:
    """Hash a row's host and ten-minute landing slot. Hash collisions between slots are possible."""
    return F.xxhash64("host", floor_to(landed_us_col, _SLOT_WIDTH_US))


def aggregate_landing_slots(df: DataFrame) -> DataFrame:
    """Return the first arrival time (``first_us``) and event-time range (``oldest_us``, ``newest_us``) per host and slot."""
    agg_exprs = (
        F.min("landed_us").alias("first_us"),
        F.min("us").alias("oldest_us"),
        F.max("us").alias("newest_us"),
    )
    return (
        df.groupBy("host", floor_to("landed_us", _SLOT_WIDTH_US).alias("slot"))
        .agg(*agg_exprs)
        .drop("slot")
    )


def find_late_candidate_slots(
    slots: DataFrame, previous_arrivals: DataFrame, lateness_us: int
) -> DataFrame:
    """Return each host's last slot and any slot where a row may lag its high-water mark by ``lateness_us`` or more.

    ``slots`` is the output of :func:`aggregate_landing_slots`. Each selected slot is returned as its ``slot_key``
    and a synthetic row (``host``, ``landed_us``, ``us``) that summarises all preceding slots.
    ``previous_arrivals`` holds each host's last arrival before these slots, which is also returned as synthetic
    rows, with a null key. Any slot that starts before that arrival is included and flagged ``out_of_order``.
    """
    # Summarise each host's history in two rows: its last arrival, which may still receive rows, and everything before it.
    history = previous_arrivals.selectExpr(
        "host",
        "stack(2, landed_us - 1, anchor_us, landed_us, newest_us) AS (landed_us, past_us)",
    )
    arrival_window = Window.partitionBy("host").orderBy(F.asc_nulls_first("first_us"))
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        "us": F.max("newest_us").over(preceding_window),
        "newest_past_us": F.max("past_us").over(preceding_window),
        "out_of_order": F.col("first_us") < F.max("landed_us").over(preceding_window),
        "next_us": F.lead("first_us").over(arrival_window),
    }
    is_candidate = f"out_of_order OR next_us IS NULL OR greatest(newest_past_us, us, newest_us) - oldest_us >= {lateness_us}"
    return (
        slots.unionByName(history, allowMissingColumns=True)
        .withColumns(window_cols)
        .filter(f"landed_us IS NOT NULL OR (first_us IS NOT NULL AND ({is_candidate}))")
        .select(
            "host",
            F.expr("coalesce(first_us - 1, landed_us) AS landed_us"),
            F.expr("if(first_us IS NULL, past_us, us) AS us"),
            F.when(F.isnotnull("first_us"), slot_key("first_us")).alias("slot_key"),
            "out_of_order",
        )
    )
