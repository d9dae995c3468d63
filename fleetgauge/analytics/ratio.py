"""Inbound-to-outbound traffic ratios over a trailing window.

A summary contains the first and last timestamps in the window, the sample count and the unweighted
mean ratio. Samples with a null ratio are counted but excluded from the mean. Duplicates are included.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    MINUTE,
    from_micros,
    duration_to_micros,
    time_literal,
    time_text,
    to_micros,
)
from fleetgauge.functions.units import ratio_in_out
from fleetgauge.operators.counters import counter_increases
from fleetgauge.operators.measures import (
    Measures,
    build_aggregates,
    lowest,
    merge_aggregates,
    to_partial_measures,
    tally,
    total,
)
from fleetgauge.operators.ordered import with_previous
from fleetgauge.operators.samples import (
    filter_time_range,
    filter_valid_times,
    with_time,
)
from fleetgauge.operators.sliding import with_trailing_aggregates
from fleetgauge.operators.trailing import (
    TEN_MINUTES,
    filter_latest_window,
    window_lower_bound,
)
from fleetgauge.schemas import COUNTERS, NET_IN, NET_OUT
from fleetgauge.workspace import materialise

HORIZON_MINUTES = (1, 10, 60, 360, 1440)


def select_network_columns(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys, the available sample time columns and both network counters."""
    time_columns = [
        name
        for name in ("sample_date", "ts_text", "ts")
        if name in samples.columns and name not in keys
    ]
    return samples.select(*keys, *time_columns, *COUNTERS)


def with_ratio(samples: DataFrame) -> DataFrame:
    """Return ``host`` (if present), ``ts``, both counters and ``ratio_in_out`` for each sample."""
    host_columns = ["host"] if "host" in samples.columns else []
    return with_time(samples).select(
        *host_columns, "ts", *COUNTERS, ratio_in_out().alias("ratio_in_out")
    )


def summarise(
    window_samples: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the summary and any ``extra_aggs`` for each series. Empty input produces no rows."""
    summary = window_samples.groupBy(*keys).agg(
        F.min("ts").alias("window_start_ts"),
        F.max("ts").alias("window_end_ts"),
        F.count("*").alias("points_count"),
        F.avg(ratio_in_out()).alias("avg_ratio_in_out"),
        *extra_aggs,
    )
    return summary.filter("points_count > 0")


def compute_trailing_ratio(
    samples: DataFrame,
    keys: Sequence[str] = (),
    length: timedelta = TEN_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarise the window ending at each series' latest sample, ignoring samples after ``as_of``."""
    samples = select_network_columns(samples, keys)
    if as_of is not None:
        if "sample_date" in samples.columns:
            samples = samples.filter(
                F.col("sample_date") <= time_literal(as_of).cast("date")
            )
        if "ts" not in samples.columns:
            samples = samples.filter(
                F.col("ts_text") <= as_of.isoformat(timespec="microseconds")
            )
        samples = with_time(samples).filter(F.col("ts") <= time_literal(as_of))
    return summarise(filter_latest_window(samples, keys, length), keys)


def with_text_bounds(summaries: DataFrame) -> DataFrame:
    """Format the window bounds as strings for database result tables that store them as text."""
    return summaries.withColumns(
        {name: time_text(name, " ") for name in ("window_start_ts", "window_end_ts")}
    )


def count_loaded_samples(
    samples: DataFrame, length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return one row with the sample count, the null timestamp count and the nominal window bounds."""
    return with_time(samples).agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(F.isnull("ts")).alias("rows_without_time"),
        window_lower_bound(F.max("ts"), length).alias("window_start"),
        F.max("ts").alias("window_end"),
    )


def describe_run(samples: DataFrame, length: timedelta = TEN_MINUTES) -> DataFrame:
    """Return input statistics for a single-series run: :func:`count_loaded_samples` plus ``rows_in_window``."""
    counts = materialise(count_loaded_samples(samples, length))
    window_samples = filter_time_range(
        samples,
        counts.select("window_start").scalar(),
        counts.select("window_end").scalar(),
    )
    return counts.withColumn(
        "rows_in_window", window_samples.agg(F.count("*")).scalar()
    )


def get_oldest_samples(samples: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` oldest samples with their ratios, numbered from 1. Unparseable timestamps sort first."""
    ratios = with_ratio(samples)
    sort_keys = [
        "ts",
        *[name for name in ("host", *COUNTERS) if name in ratios.columns],
    ]
    return (
        ratios.orderBy(*sort_keys)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*")
    )


def compute_ratio_by_horizon(
    samples: DataFrame, minutes: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Summarise each host over several window lengths, looking up its anchor timestamp only once."""
    window_samples = filter_latest_window(
        select_network_columns(samples, ["host"]),
        ["host"],
        timedelta(minutes=max(minutes)),
    )
    horizon_samples = (
        window_samples.withColumn("age", to_micros("anchor_ts") - to_micros("ts"))
        .withColumn("window_minutes", F.explode(F.lit(sorted(set(minutes)))))
        .filter(f"age < window_minutes * {MINUTE}L")
    )
    return summarise(horizon_samples, ["host", "window_minutes"])


def compute_increase_ratio(
    samples: DataFrame, length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute each host's ratio from counter increases within its window rather than totals since boot."""
    window_samples = filter_valid_times(
        filter_latest_window(
            select_network_columns(samples, ["host"]), ["host"], length
        )
    )
    points = window_samples.groupBy("host", "us").agg(
        *[F.max(name).alias(name) for name in COUNTERS]
    )

    # Points with a null counter are partitioned separately: they can set the window end but add no traffic.
    is_complete = F.isnotnull(NET_IN) & F.isnotnull(NET_OUT)
    lagged = with_previous(
        points.withColumn("complete", is_complete), ["host", "complete"], COUNTERS
    )
    return (
        lagged.withColumns(counter_increases({"in_mb": NET_IN, "out_mb": NET_OUT}))
        .withColumn("counted", F.expr("complete AND prev_us IS NOT NULL"))
        .groupBy("host")
        .agg(
            from_micros(F.max("us")).alias("window_end_ts"),
            F.count_if("counted").alias("interval_count"),
            F.expr("sum(if(counted, in_mb, 0)) AS in_mb"),
            F.expr("sum(if(counted, out_mb, 0)) AS out_mb"),
        )
        .withColumn("increase_ratio", F.try_divide("in_mb", "out_mb"))
    )


def ratio_measures() -> Measures:
    """Return the mergeable partial aggregates used to summarise timestamped samples."""
    ratio = ratio_in_out()
    return {
        "first_us": lowest("us"),
        "points_count": tally(),
        "ratio_sum": total(ratio),
        "ratio_count": tally(ratio),
    }


def mean_ratio() -> Column:
    """Compute ``avg_ratio_in_out`` from the :func:`ratio_measures` columns."""
    return F.try_divide("ratio_sum", "ratio_count").alias("avg_ratio_in_out")


def summary_columns(anchor_us: str) -> list[Column]:
    """Build the summary columns from the :func:`ratio_measures` columns and the window's anchor timestamp."""
    return [
        from_micros("first_us").alias("window_start_ts"),
        from_micros(anchor_us).alias("window_end_ts"),
        F.col("points_count"),
        mean_ratio(),
    ]


def compute_ratio_rollup(
    samples: DataFrame, samplers: DataFrame, length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Roll up the per-host windows to service, site and fleet level. Means are over samples, not hosts."""
    window_samples = filter_valid_times(
        filter_latest_window(
            select_network_columns(samples, ["host"]), ["host"], length
        )
    )
    host_aggregates = (
        window_samples.groupBy("host")
        .agg(*build_aggregates(ratio_measures()))
        .join(samplers, "host", "left")
    )
    rollups = host_aggregates.rollup("site", "service_name").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'service' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain"
        ),
        F.count("*").alias("host_count"),
        *merge_aggregates(ratio_measures()),
    )
    return rollups.filter("host_count > 0").select(
        "grain", "site", "service_name", "host_count", "points_count", mean_ratio()
    )


def compute_ratio_history(
    samples: DataFrame, keys: Sequence[str] = (), length: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute the trailing-window summary as of every distinct sample timestamp in each series."""
    measures = ratio_measures()
    partial_aggregates = (
        filter_valid_times(samples)
        .groupBy(*keys, "us")
        .agg(*build_aggregates(measures))
    )
    return with_trailing_aggregates(
        partial_aggregates,
        keys,
        duration_to_micros(length),
        to_partial_measures(measures),
    ).select(*keys, *summary_columns("us"))
