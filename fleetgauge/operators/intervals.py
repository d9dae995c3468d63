"""Aggregations over time intervals without a range join.

A range join yields a row for each timestamp in each interval, and both counts grow for a busy host.
Instead, positions in a series are numbered from 1 and grouped into aligned blocks of 1, 2, 4, ...
positions, as in a segment tree. A position belongs to one block per level and any range decomposes
into at most two blocks per level, so an equi-join suffices and its fan-out per row is logarithmic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.times import floor_to
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.measures import Measures, merge_aggregates, total, values
from fleetgauge.operators.ordered import with_running_aggregates
from fleetgauge.workspace import materialise

BLOCK_KEYS = ("_level", "_block")


def explode_point_to_blocks(df: DataFrame, position_col: str) -> DataFrame:
    """Explode each row into one row per block that contains its position and could be part of a range."""
    return df.withColumn(
        "_level", F.expr(f"explode(sequence(0, length(bin({position_col})) - 1))")
    ).withColumn("_block", F.expr(f"shiftright({position_col}, _level)"))


def explode_range_to_blocks(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into one row per block in the decomposition of ``[start_col, end_col)``."""
    # At each level the blocks inside the range are low <= b < high. Sibling blocks merge into a block
    # of the next level, which leaves at most one unpaired block at either end.
    unpaired_blocks = (
        "array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL))"
    )
    return (
        df.filter(f"{start_col} < {end_col}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bin({end_col} - {start_col})) - 1)) AS _level",
        )
        .selectExpr(
            "*",
            f"shiftright({start_col} - 1, _level) + 1 AS _low",
            f"shiftright({end_col}, _level) AS _high",
        )
        .filter("_low < _high")
        .selectExpr("*", f"explode({unpaired_blocks}) AS _block")
        .filter("_block IS NOT NULL")
        .drop("_low", "_high")
    )


def over_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    order: str = "us",
    persist_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """For each interval, aggregate the measures over the rows of its series with ``from_us <= order < to_us``.

    ``intervals`` must have distinct rows. Intervals may overlap and be of any length; one with no
    matching rows gets null measures. ``persist_fn`` persists an intermediate result that is read
    several times; streaming callers pass a caching function to avoid leaving a checkpoint per batch.
    """
    bounds = intervals.select(
        *keys,
        F.explode(F.array("from_us", "to_us")).alias(order),
        F.lit(1).alias("_bound"),
    )
    point_aggregates = (
        df.withColumns(values(measures))
        .select(*keys, order, *measures)
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy(*keys, order)
        .agg(F.max("_bound").alias("_bound"), *merge_aggregates(measures))
    )

    # A segment spans two consecutive bounds, so there are at most twice as many segments as intervals.
    segments = persist_fn(
        with_running_aggregates(
            point_aggregates, keys, {"_segment": total("_bound")}, order
        )
        .filter("_segment IS NOT NULL")
        .groupBy(*keys, "_segment")
        .agg(F.min(order).alias(order), *merge_aggregates(measures))
    )
    blocks = (
        explode_point_to_blocks(segments, "_segment")
        .groupBy(*keys, *BLOCK_KEYS)
        .agg(*merge_aggregates(measures))
    )

    ranges = intervals
    for bound_col, position_col in (("from_us", "_first"), ("to_us", "_end")):
        segment_starts = segments.select(
            *keys, F.col(order).alias(bound_col), F.col("_segment").alias(position_col)
        )
        ranges = null_safe_join(ranges, segment_starts, [*keys, bound_col])
    interval_blocks = null_safe_join(
        explode_range_to_blocks(ranges, "_first", "_end"), blocks, [*keys, *BLOCK_KEYS]
    )
    return (
        interval_blocks.unionByName(intervals, allowMissingColumns=True)
        .groupBy(*intervals.columns)
        .agg(*merge_aggregates(measures))
    )


def split_at_periods(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, width: int
) -> DataFrame:
    """Emit one row per clock-aligned ``period`` that ``[start, end)`` intersects, with the ``overlap`` duration."""
    start = as_column(start)
    end = as_column(end)
    period = F.col("period")
    periods = F.sequence(floor_to(start, width), end - 1, F.lit(width).cast("long"))
    overlap = F.least(end, period + width) - F.greatest(start, period)
    return df.withColumn("period", F.explode(periods)).withColumn("overlap", overlap)
