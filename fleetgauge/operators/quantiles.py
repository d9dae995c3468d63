"""Exact quantiles of groups that are too large for one task.

Spark's exact percentiles collect each group's distinct values in one task's memory. Instead, values
are counted first and then ranked within range buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Return one row per group and distinct value, with ``last_rank`` and the group's ``value_count``.

    ``last_rank`` is the 1-based ascending position of the value's last occurrence. ``bucket`` splits the
    value range into buckets that are sorted in parallel, and must be non-decreasing in the value.
    Group the result by ``keys`` and aggregate it with :func:`nearest_rank` or :func:`median`.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_repeats"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*keys).orderBy("_band")
    total_count = F.sum("_repeats")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Each bucket gets a seed row, sorted first, with the group's size and the row count of all lower buckets.
    seed_rows = (
        counts.groupBy(*keys, "_band")
        .agg(total_count.alias("_repeats"))
        .select(
            *keys,
            "_band",
            total_count.over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("_repeats"),
            total_count.over(unbounded_window).alias("value_count"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        seed_rows.unionByName(counts, allowMissingColumns=True)
        .select(
            *keys,
            value_col,
            total_count.over(running_window).alias("last_rank"),
            F.max("value_count").over(running_window).alias("value_count"),
        )
        .filter(F.isnotnull(value_col))
    )


def _value_at_rank(value_col: str, rank_expr: str) -> Column:
    return F.min(F.when(F.expr(f"last_rank >= {rank_expr}"), F.col(value_col)))


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return the value at rank ``ceil(percentile / 100 * count)``, without interpolation."""
    return _value_at_rank(value_col, f"({percentile} * value_count + 99) DIV 100")


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    return (
        _value_at_rank(value_col, "(value_count + 1) DIV 2")
        + _value_at_rank(value_col, "value_count DIV 2 + 1")
    ) / 2
