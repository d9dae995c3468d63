"""Replay past runs of the summary job and find those affected by late-arriving data.

Joining runs to samples would be quadratic for a high-volume host. Instead, each distinct run time of
a host gets a sequence number, ``turn``. The anchor (window end) never decreases from one run to the
next, so each sample falls in the windows of one contiguous range of runs:

* ``reached``: the first run whose anchor is at or after the sample's event time,
* ``seen``: the first run by which the sample had arrived,
* ``passed``: the first run whose window has moved past the sample.

The sample was included in runs ``[seen, passed)`` and missed by runs ``[reached, min(seen, passed))``.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.analytics.ratio import ratio_measures, summary_columns
from fleetgauge.functions.times import (
    DAY,
    floor_to,
    from_micros,
    duration_to_micros,
    to_micros,
)
from fleetgauge.operators.intervals import (
    BLOCK_KEYS,
    explode_point_to_blocks,
    explode_range_to_blocks,
)
from fleetgauge.operators.joins import null_safe_join, lookup, salted_join
from fleetgauge.operators.measures import (
    build_aggregates,
    highest,
    merge_aggregates,
    total,
)
from fleetgauge.operators.ordered import with_skew_flag, with_running_aggregates
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.operators.trailing import TEN_MINUTES
from fleetgauge.schemas import COUNTERS
from fleetgauge.workspace import materialise

_TIMELINE_KEYS = ("host", "server_us")
_HOST_DAY_KEYS = ("host", "_slice")
_BEFORE_ALL_RUNS = -(2**61)

# Maximum rows sorted as one group, and the target rows per task. Fits one day of samples at 1 Hz.
_ORDERED_ROWS = 100_000


def _build_server_timeline(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per host and arrival or run time, with the anchor and run number as of that time."""
    events = (
        samples.select(*_TIMELINE_KEYS, "us", F.lit(0).alias("is_run"))
        .unionByName(
            runs.select(*_TIMELINE_KEYS, F.lit(1).alias("is_run")),
            allowMissingColumns=True,
        )
        .groupBy(*_TIMELINE_KEYS)
        .agg(
            F.count("us").alias("row_count"),
            F.min("us").alias("oldest_us"),
            F.max("us").alias("newest_us"),
            F.max("is_run").alias("is_run"),
        )
    )
    running_aggs = {"anchor_us": highest("newest_us"), "turn": total("is_run")}
    return materialise(
        with_running_aggregates(events, ["host"], running_aggs, "server_us")
    )


def _find_first_visible_run(
    timeline: DataFrame, numbered_runs: DataFrame, length: int
) -> DataFrame:
    """Return the first run to see each arrival (``seen``), pruning arrivals clearly outside every window."""
    anchor_bucket = floor_to("anchor_us", length)
    window_buckets = numbered_runs.select(
        "host",
        F.explode(F.array(anchor_bucket - length, anchor_bucket)).alias("stretch"),
    ).distinct()
    arrivals = timeline.filter("row_count > 0").withColumn(
        "stretch", floor_to("newest_us", length)
    )
    matched_arrivals = null_safe_join(
        arrivals.filter("oldest_us >= stretch"),
        window_buckets,
        ["host", "stretch"],
        "left_semi",
    )
    candidates = matched_arrivals.unionByName(arrivals.filter("oldest_us < stretch"))
    return materialise(
        candidates.selectExpr(*_TIMELINE_KEYS, "turn + 1 - is_run AS seen")
    )


def _aggregate_by_run_range(
    samples: DataFrame,
    timeline: DataFrame,
    numbered_runs: DataFrame,
    length: int,
    join_fn: Callable,
) -> DataFrame:
    """Aggregate the ratio measures by host and the run numbers ``reached``, ``seen`` and ``passed``."""
    measures = ratio_measures()
    sample_aggs = (
        join_fn(
            samples,
            _find_first_visible_run(timeline, numbered_runs, length),
            _TIMELINE_KEYS,
            counts=timeline,
        )
        .groupBy("host", "us", "seen")
        .agg(*build_aggregates(measures))
    )

    # Double the timestamps so samples get even sort keys and window bounds odd ones, which avoids ties.
    window_bounds = numbered_runs.selectExpr(
        "host",
        f"stack(2, 2 * (anchor_us - {length}) + 1, turn, NULL, 2 * anchor_us + 1, NULL, turn)"
        " AS (position, opened, closed)",
    )
    events = sample_aggs.withColumn("position", 2 * F.col("us")).unionByName(
        window_bounds, allowMissingColumns=True
    )
    running_aggs = {"opened": highest("opened"), "closed": highest("closed")}
    return (
        with_running_aggregates(materialise(events), ["host"], running_aggs, "position")
        .filter("seen IS NOT NULL AND opened IS NOT NULL")
        .groupBy(
            "host",
            F.expr("coalesce(closed, 0) + 1 AS reached"),
            "seen",
            F.expr("opened + 1 AS passed"),
        )
        .agg(*merge_aggregates(measures))
    )


def _window_parts(
    samples: DataFrame, runs: DataFrame, length: timedelta, join_fn: Callable = lookup
) -> DataFrame:
    """Return partial ratio aggregates for each run's window, flagged ``late`` if they arrived after the run.

    ``join_fn`` joins the samples to their arrivals.
    """
    valid_samples = filter_valid_times(samples).withColumn(
        "server_us", to_micros("landed_at")
    )
    runs = runs.withColumn("server_us", to_micros("run_at"))
    timeline = _build_server_timeline(valid_samples, runs)
    numbered_runs = materialise(timeline.filter("is_run = 1 AND anchor_us IS NOT NULL"))
    run_ranges = _aggregate_by_run_range(
        valid_samples, timeline, numbered_runs, duration_to_micros(length), join_fn
    ).selectExpr(
        "*",
        "stack(2, false, seen, passed, true, reached, least(seen, passed)) AS (late, first_turn, end_turn)",
    )
    range_blocks = explode_range_to_blocks(run_ranges, "first_turn", "end_turn")
    block_aggs = range_blocks.groupBy("host", *BLOCK_KEYS, "late").agg(
        *merge_aggregates(ratio_measures())
    )
    return null_safe_join(
        explode_point_to_blocks(
            null_safe_join(runs, numbered_runs, _TIMELINE_KEYS), "turn"
        ),
        block_aggs,
        ["host", *BLOCK_KEYS],
    )


def _with_anchor_day(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``_slice``, the latest event day with data as of each run, and drop runs without an anchor."""
    # Double the timestamps so an arrival sorts before a run with the same timestamp.
    first_arrivals = days.select(
        "host", F.col("_slice").alias("day"), (2 * F.col("server_us")).alias("position")
    )
    run_starts = runs.select(
        "host", "run_id", "run_at", (2 * to_micros("run_at") + 1).alias("position")
    )
    events = first_arrivals.unionByName(run_starts, allowMissingColumns=True)
    return (
        with_running_aggregates(events, ["host"], {"day": highest("day")}, "position")
        .filter("run_at IS NOT NULL AND day IS NOT NULL")
        .selectExpr("host", "day AS _slice", "run_at AS server_ts", "run_id")
    )


def _filter_revision_candidates(
    samples: DataFrame, runs: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Prune ``samples`` and ``runs`` to the runs that may have missed late data and the samples they need.

    Each host-day of samples is sorted by server time together with the runs anchored in that day.
    A skewed host-day that is too large to sort is salted across all tasks and left unpruned.
    """
    day = F.col("_slice")
    is_run = F.isnull("us")
    us = F.col("us")
    valid_samples = filter_valid_times(samples).select(
        "host",
        floor_to("us", DAY).alias("_slice"),
        F.col("landed_at").alias("server_ts"),
        "us",
        *COUNTERS,
    )
    first_arrival = F.min(
        F.coalesce(to_micros("server_ts"), F.lit(_BEFORE_ALL_RUNS))
    ).alias("server_us")
    days = materialise(
        valid_samples.groupBy(*_HOST_DAY_KEYS).agg(
            first_arrival, F.count("*").alias("row_count")
        )
    )
    anchored_runs = materialise(_with_anchor_day(runs, days))
    partial_counts = days.drop("server_us").unionByName(
        anchored_runs.select(*_HOST_DAY_KEYS, F.lit(1).alias("row_count"))
    )
    host_day_counts = materialise(
        partial_counts.groupBy(*_HOST_DAY_KEYS).agg(
            F.sum("row_count").alias("row_count")
        )
    )
    ((row_count,),) = host_day_counts.select(
        F.coalesce(F.sum("row_count"), F.lit(0))
    ).collect()
    num_partitions = max(
        int(valid_samples.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / _ORDERED_ROWS),
    )

    skewed_days = host_day_counts.filter(F.col("row_count") > _ORDERED_ROWS)
    day_window = Window.partitionBy(*_HOST_DAY_KEYS, "lane").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = day_window.orderBy("server_ts", F.asc_nulls_last("us"))
    following_window = day_window.orderBy(F.desc("server_ts"), F.desc_nulls_first("us"))
    may_have_late_data = (F.min("us").over(following_window) <= F.col("anchor_us")) | (
        F.col("anchor_us") - length < day
    )
    # A sample may fall in the window of an earlier run, a later run, or a run anchored in a later day.
    is_sample_needed = (
        (us <= F.col("anchor_us"))
        | (us > F.col("next_anchor_us") - length)
        | (us > day + DAY - length)
    )
    candidates = materialise(
        with_skew_flag(
            valid_samples.unionByName(anchored_runs, allowMissingColumns=True),
            skewed_days,
            ["host"],
        )
        .withColumn(
            "lane",
            F.when(
                F.col("_crowded"), F.hash("server_ts", "us", F.spark_partition_id())
            ),
        )
        .drop("_crowded")
        .repartition(num_partitions, *_HOST_DAY_KEYS, "lane")
        .withColumn("anchor_us", F.max("us").over(preceding_window))
        .withColumn("in_doubt", is_run & may_have_late_data)
        .withColumn(
            "next_anchor_us",
            F.min(F.when(F.col("in_doubt"), F.col("anchor_us"))).over(following_window),
        )
        .filter(F.isnotnull("lane") | F.col("in_doubt") | is_sample_needed)
        .select("host", "run_id", "server_ts", from_micros("us").alias("ts"), *COUNTERS)
    )
    return (
        candidates.filter("ts IS NOT NULL").selectExpr(
            "host", "ts", *COUNTERS, "server_ts AS landed_at"
        ),
        candidates.filter("ts IS NULL").selectExpr(
            "run_id", "host", "server_ts AS run_at"
        ),
    )


def replay_runs(
    samples: DataFrame, runs: DataFrame, length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Recompute each recorded run's summary from the samples of its host that had arrived by the run time."""
    return (
        _window_parts(samples, runs, length)
        .filter("NOT late")
        .groupBy("run_id", "host", "run_at", "anchor_us")
        .agg(*merge_aggregates(ratio_measures()))
        .select("run_id", "host", "run_at", *summary_columns("anchor_us"))
    )


def find_revised_runs(
    samples: DataFrame, runs: DataFrame, length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return the runs whose window received late data, with their original and revised results."""
    samples, runs = _filter_revision_candidates(
        samples, runs, duration_to_micros(length)
    )
    # Nearly every remaining sample has a distinct arrival time, so the arrivals are too large to broadcast.
    return (
        _window_parts(samples, runs, length, salted_join)
        .groupBy("run_id", "host", from_micros("anchor_us").alias("window_end_ts"))
        .agg(
            F.expr("sum(points_count) FILTER (WHERE NOT late) AS seen_count"),
            F.expr(
                "try_divide(sum(if(late, NULL, ratio_sum)), sum(if(late, 0, ratio_count))) AS seen_avg_ratio"
            ),
            F.expr("sum(points_count) AS revised_count"),
            F.expr("try_divide(sum(ratio_sum), sum(ratio_count)) AS revised_avg_ratio"),
        )
        .filter("revised_count > seen_count")
    )
