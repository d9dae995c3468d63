"""Order-dependent operators that avoid processing a whole series in a single task.

A window partitioned by host alone would sort a busy host's entire history in one task. Instead, each
series is split into short time slices that are processed in parallel, and only one or two rows per
slice go through a series-wide window. Inputs have one row per timestamp, so a slice's size is
bounded by its width and the second stage by the time span, regardless of how many rows a host sends.

A burst can still skew one slice. When skew detection runs, skewed slices are split into one-second
slices, which hold at most a million distinct timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import SECOND, floor_to
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.measures import (
    Measures,
    build_aggregates,
    merge_aggregates,
    merge_aggregates_over,
    tally,
    values,
)
from fleetgauge.workspace import materialise

SLICE_SETTING = "spark.fleetgauge.sliceSeconds"
BURST_SETTING = "spark.fleetgauge.splitHostBursts"

_SLICE_SECONDS = (600, 300, 120, 60)
_MIN_SKEW_ROWS = 5_000
_ALWAYS_CROWDED_ROWS = 2_000_000


def get_slice_width(spark: SparkSession) -> int:
    """Return the slice width in microseconds, from ``spark.fleetgauge.sliceSeconds`` if set.

    The default shrinks from ten minutes to one as the number of shuffle partitions grows, so that
    one day of a single series can use all of them.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_seconds = next(
        (s for s in _SLICE_SECONDS if 86_400 // s >= num_partitions), _SLICE_SECONDS[-1]
    )
    return int(spark.conf.get(SLICE_SETTING, str(default_seconds))) * SECOND


def find_skewed_slices(sliced: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys, ``_slice`` and ``row_count`` of slices that exceed one task's share of the rows, or None.

    Detection costs an extra scan. It always runs when ``keys`` is empty, since the whole fleet's samples
    then share the slices. Otherwise it runs only if ``spark.fleetgauge.splitHostBursts`` is true.
    """
    conf = sliced.sparkSession.conf
    if keys and conf.get(BURST_SETTING, "false").lower() != "true":
        return None
    counts = sliced.groupBy(*keys, "_slice").agg(F.count("*").alias("row_count"))
    rows_per_partition = counts.agg(F.sum("row_count")).scalar() / int(
        conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = F.least(
        F.greatest(rows_per_partition, F.lit(_MIN_SKEW_ROWS)),
        F.lit(_ALWAYS_CROWDED_ROWS),
    )
    skewed_slices = materialise(counts.filter(F.col("row_count") > skew_threshold))
    return None if skewed_slices.isEmpty() else skewed_slices


def with_skew_flag(
    sliced: DataFrame, skewed_slices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``_crowded`` flag that is true for rows in the slices returned by :func:`find_skewed_slices`."""
    skew_flags = skewed_slices.select(*keys, "_slice", F.lit(True).alias("_crowded"))
    return lookup(
        sliced, skew_flags, [*keys, "_slice"], "left", counts=skewed_slices
    ).fillna(False, "_crowded")


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: str, width: int | None = None
) -> DataFrame:
    sliced = df.withColumn(
        "_slice", floor_to(order, width or get_slice_width(df.sparkSession))
    )
    skewed_slices = None if width else find_skewed_slices(sliced, keys)
    if skewed_slices is None:
        return sliced
    slice_start = F.when(F.col("_crowded"), floor_to(order, SECOND)).otherwise(
        F.col("_slice")
    )
    return (
        with_skew_flag(sliced, skewed_slices, keys)
        .withColumn("_slice", slice_start)
        .drop("_crowded")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    order: str = "us",
    width: int | None = None,
) -> DataFrame:
    """Add a ``prev_<name>`` lag column for ``order`` and each of ``columns``, null in the first row of a series.

    ``order`` must be numeric and unique within the series identified by ``keys``.
    """
    sliced = _with_slices(df, keys, order, width)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    series_window = Window.partitionBy(*keys).orderBy(order)
    lags = {f"prev_{name}": F.lag(name) for name in (order, *columns)}
    lagged = sliced.withColumns(
        {
            **{name: lag.over(slice_window) for name, lag in lags.items()},
            "_last": F.lead(order).over(slice_window).isNull(),
        }
    ).withColumn("_first", F.isnull(f"prev_{order}"))

    # A slice's first row follows the previous slice's last row, so its lag needs only the boundary rows.
    boundary_rows = lagged.filter("_first OR _last")
    first_rows = boundary_rows.withColumns(
        {name: lag.over(series_window) for name, lag in lags.items()}
    ).filter("_first")
    return (
        lagged.filter("NOT _first")
        .unionByName(first_rows)
        .drop("_slice", "_first", "_last")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    order: str = "us",
    include_current: bool = True,
) -> DataFrame:
    """Add each measure's running aggregate per series, in ascending ``order``; null for an empty frame.

    ``df`` is read twice, so materialise it if it is expensive to compute.
    """
    return _compute_running_aggregates(
        _with_slices(df, keys, order), keys, measures, order, include_current
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    is_run_start: Column,
    measures: Measures,
) -> DataFrame:
    """Return one row per run of consecutive rows, with ``first_us``, the next run's start ``next_us`` and the measures.

    A run starts wherever ``is_run_start``, a condition on ``columns`` and their ``prev_<name>`` lags, is
    true. Runs are detected within slices, and only each slice's first and last run are merged across slices.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("us")
    lags = {f"prev_{name}": F.lag(name).over(slice_window) for name in columns}
    partial_runs = materialise(
        _with_slices(df, keys, "us")
        .withColumns({**lags, "next_us": F.lead("us").over(slice_window)})
        .withColumn("_piece", F.count_if(is_run_start).over(slice_window))
        .groupBy(*keys, "_slice", "_piece")
        .agg(
            F.min("us").alias("first_us"),
            F.max_by("next_us", "us").alias("next_us"),
            *[F.min_by(name, "us").alias(name) for name in columns],
            *[F.max_by(name, "us").alias(f"_last_{name}") for name in columns],
            *build_aggregates(measures),
        )
    )

    at_slice_boundary = F.expr("_piece = 0 OR next_us IS NULL")
    series_window = Window.partitionBy(*keys).orderBy("first_us")
    lags = {
        f"prev_{name}": F.lag(f"_last_{name}").over(series_window) for name in columns
    }
    merged_runs = (
        partial_runs.filter(at_slice_boundary)
        .withColumns(
            {
                **lags,
                "next_us": F.coalesce(
                    "next_us", F.lead("first_us").over(series_window)
                ),
            }
        )
        .withColumn(
            "_run", F.count_if((F.col("_piece") > 0) | is_run_start).over(series_window)
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_us").alias("first_us"),
            F.max_by("next_us", "first_us").alias("next_us"),
            *merge_aggregates(measures),
        )
        .drop("_run")
    )
    return merged_runs.unionByName(
        partial_runs.filter(~at_slice_boundary).select(*merged_runs.columns)
    )


def with_global_row_number(df: DataFrame, order: str, name: str) -> DataFrame:
    """Add a 1-based row number ordered by a unique, non-null column of any type, without a single-task sort."""
    partitioned = materialise(
        df.repartitionByRange(order).withColumn("_slice", F.spark_partition_id())
    )
    return _compute_running_aggregates(
        partitioned, (), {name: tally()}, order, include_current=True
    )


def _compute_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    order: str,
    include_current: bool,
) -> DataFrame:
    sliced = sliced.withColumns(values(measures))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Both branches select the same input columns so that Spark reuses the input's last shuffle exchange.
    other_cols = [
        name
        for name in sliced.columns
        if name not in {*keys, *measures, order, "_slice"}
    ]
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *merge_aggregates(measures), *[F.first(c).alias(c) for c in other_cols]
    )
    seed_rows = slice_totals.withColumns(
        merge_aggregates_over(measures, preceding_window)
    )

    # Each slice gets a seed row that aggregates all preceding slices. Its order value is null, so it sorts first.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        seed_rows.unionByName(sliced, allowMissingColumns=True)
        .withColumns(merge_aggregates_over(measures, running_window))
        .filter(F.isnotnull(order))
        .select(*sliced.drop("_slice").columns)
    )
