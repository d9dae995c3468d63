"""Trailing-window aggregates for every row of a time series.

Spark's sliding range frame recomputes the whole window for each row, which is quadratic in a
dense series. Instead, each window is assembled from three running aggregates:

* the prefix of the slice in which it ends,
* the full slices before that, merged once per slice,
* the suffix of the slice in which it starts.

For the suffix, each row is duplicated as an expiry row (``_echo``) one window length later, when it
leaves the window. Nothing is subtracted, so a very large value cannot cause precision loss in later windows.

Skewed slices are split into seconds, each seeded with the prefix aggregate before it and the suffix aggregate after it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import SECOND, floor_to
from fleetgauge.operators.measures import (
    Measures,
    merge_aggregates,
    merge_aggregates_over,
    values,
)
from fleetgauge.operators.ordered import (
    find_skewed_slices,
    get_slice_width,
    with_skew_flag,
)


def _split_skewed_slices(
    events: DataFrame, skewed_slices: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Add ``_second`` (null outside skewed slices) and, for each second, prefix and suffix seed rows with null ``us``."""
    second = F.when(F.col("_crowded"), floor_to("us", SECOND))
    flagged = with_skew_flag(events, skewed_slices, keys).withColumn("_second", second)
    exploded = flagged.filter("_crowded").withColumn(
        "_side", F.expr("explode(array(false, true))")
    )
    masked_values = {
        name: F.when(F.col("_echo") == F.col("_side"), F.col(name)) for name in measures
    }
    grouped = exploded.withColumns(masked_values).groupBy(
        *keys, "_slice", "_second", F.col("_side").alias("_echo")
    )
    seed_window = Window.partitionBy(*keys, "_slice", "_echo").orderBy(
        F.expr("if(_echo, -_second, _second)")
    )
    seed_exprs = merge_aggregates_over(
        measures, seed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = grouped.agg(*merge_aggregates(measures)).withColumns(seed_exprs)
    return flagged.drop("_crowded").unionByName(seed_rows, allowMissingColumns=True)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    length: int,
    measures: Measures,
    include_current: bool = True,
) -> DataFrame:
    """Add each measure over ``(us - length, us]``, or over ``[us - length, us)`` if ``include_current`` is false.

    ``df`` must be unique on ``keys`` and ``us``, and is read more than once. ``length`` must be a whole
    number of seconds, given in microseconds. A measure over no values is null.
    """
    if length <= 0 or length % SECOND:
        raise ValueError(
            "a sliding window must last a whole, positive number of seconds"
        )
    width = math.gcd(length, get_slice_width(df.sparkSession))
    rows = df.withColumns(values(measures))

    events = (
        rows.withColumn("_echo", F.expr("explode(array(false, true))"))
        .withColumn("us", F.expr(f"if(_echo, us + {length}, us)"))
        .withColumn("_slice", floor_to("us", width))
    )
    skewed_slices = find_skewed_slices(events, keys)
    if width < length:
        preceding_window = (
            Window.partitionBy(*keys).orderBy("_slice").rangeBetween(width - length, -1)
        )
        slice_totals = rows.groupBy(*keys, floor_to("us", width).alias("_slice")).agg(
            *merge_aggregates(measures)
        )
        seed_rows = slice_totals.withColumns(
            {**merge_aggregates_over(measures, preceding_window), "_echo": F.lit(False)}
        )
        events = seed_rows.unionByName(events, allowMissingColumns=True).select(
            *events.columns
        )

    partition_cols = [*keys, "_slice"]
    if skewed_slices is not None:
        events = _split_skewed_slices(events, skewed_slices, keys, measures)
        partition_cols.append("_second")

    # Seed rows have a null timestamp and sort first. The tiebreaker determines which window bound is inclusive.
    is_expiry = F.col("_echo")
    tiebreaker = ~is_expiry if include_current else is_expiry
    slice_window = Window.partitionBy(*partition_cols)
    prefix_window = slice_window.orderBy("us", tiebreaker).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    suffix_window = slice_window.orderBy(
        F.desc_nulls_first("us"), tiebreaker.desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    partial_exprs, merged_exprs = {}, {}
    for name, measure in measures.items():
        partial_exprs[f"_head_{name}"] = measure.combine(
            F.when(~is_expiry, F.col(name))
        ).over(prefix_window)
        partial_exprs[f"_tail_{name}"] = measure.combine(
            F.when(is_expiry, F.col(name))
        ).over(suffix_window)
        merged_exprs[name] = measure.pair(
            F.col(f"_head_{name}"), F.col(f"_tail_{name}")
        )
    return (
        events.withColumns(partial_exprs)
        .filter("NOT _echo AND us IS NOT NULL")
        .withColumns(merged_exprs)
        .drop("_slice", "_second", "_echo", *partial_exprs)
    )
