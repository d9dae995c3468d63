"""CPU, memory and disk gauge reports for dashboards and capacity planning."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.signals import plausible_percents
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    ceil_to,
    micros_to_date,
    floor_to,
    from_micros,
    duration_to_micros,
)
from fleetgauge.operators.intervals import split_at_periods
from fleetgauge.operators.measures import (
    build_aggregates,
    highest,
    lowest,
    merge_aggregates,
    tally,
    total,
)
from fleetgauge.operators.ordered import with_previous, with_running_aggregates
from fleetgauge.operators.quantiles import nearest_rank, rank_values
from fleetgauge.operators.samples import deduplicate_points, filter_valid_times
from fleetgauge.schemas import CPU
from fleetgauge.workspace import materialise

ROLLUP_METRICS = (CPU, "ram_used_gb", "disk_used_gb")
ROLLUP_GRAINS = {"10m": 10 * MINUTE, "1h": HOUR, "1d": DAY}

# After this long without a sample, a host is considered down and no values are imputed.
OUTAGE_THRESHOLD_US = 10 * MINUTE


def compute_rollups(samples: DataFrame) -> DataFrame:
    """Compute each dashboard gauge's count, min, max and mean per host at 10-minute, hourly and daily grains.

    Samples are aggregated once, and the coarser grains are merged from the finest. Gauges stay in wide
    format until the end, and the finest grain, which has most of the rows, is not grouped a second time.
    """
    stats = {"n": tally, "low": lowest, "high": highest, "total": total}
    measures = {
        f"{metric}_{stat}": measure(metric)
        for metric in ROLLUP_METRICS
        for stat, measure in stats.items()
    }
    finest_grain = min(ROLLUP_GRAINS, key=ROLLUP_GRAINS.get)
    finest_rollup = (
        filter_valid_times(samples)
        .groupBy("host", floor_to("us", ROLLUP_GRAINS[finest_grain]).alias("slot"))
        .agg(*build_aggregates(measures))
    )
    period_structs = [
        F.struct(F.lit(grain).alias("grain"), floor_to("slot", width).alias("slot"))
        for grain, width in ROLLUP_GRAINS.items()
        if grain != finest_grain
    ]
    coarser_rollups = (
        finest_rollup.select("host", *measures, F.inline(F.array(*period_structs)))
        .groupBy("grain", "host", "slot")
        .agg(*merge_aggregates(measures))
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric_name"),
            *[F.col(f"{metric}_{stat}").alias(stat) for stat in stats],
        )
        for metric in ROLLUP_METRICS
    ]
    return (
        coarser_rollups.unionByName(
            finest_rollup.withColumn("grain", F.lit(finest_grain))
        )
        .select(
            "grain",
            "host",
            from_micros("slot").alias("period_start"),
            F.inline(F.array(*metric_structs)),
        )
        .filter("n > 0")
        .withColumn("avg_value", F.expr("total / n"))
        .withColumnsRenamed(
            {"n": "value_count", "low": "min_value", "high": "max_value"}
        )
        .drop("total")
    )


def _with_previous_cpu(samples: DataFrame) -> DataFrame:
    """Return each CPU point (``us``, ``cpu``) with the host's previous point (``prev_us``, ``prev_cpu``)."""
    return with_previous(
        deduplicate_points(samples, CPU).withColumnRenamed(CPU, "cpu"),
        ["host"],
        ["cpu"],
    )


def summarise_daily_cpu(samples: DataFrame, busy_threshold: float = 80.0) -> DataFrame:
    """Compute each host's daily time-weighted CPU load and busy time.

    Each value is carried forward until the next sample or the outage threshold, whichever comes first.
    """
    interval_end = F.least("us", F.col("prev_us") + OUTAGE_THRESHOLD_US)
    return (
        split_at_periods(
            _with_previous_cpu(samples).filter("prev_us IS NOT NULL"),
            "prev_us",
            interval_end,
            DAY,
        )
        .groupBy("host", micros_to_date("period").alias("sample_date"))
        .agg(
            F.expr(f"sum(overlap) / {SECOND} AS covered_s"),
            F.expr(
                f"sum(if(prev_cpu > {float(busy_threshold)}, overlap, 0)) / {SECOND} AS busy_s"
            ),
            F.expr("sum(prev_cpu * overlap) / sum(overlap) AS avg_cpu"),
        )
    )


def interpolate_cpu_by_minute(samples: DataFrame) -> DataFrame:
    """Resample CPU load to whole minutes with linear interpolation, leaving outages unfilled."""
    interval_start = F.expr(
        f"if(us - prev_us <= {OUTAGE_THRESHOLD_US}, prev_us + 1, us)"
    )
    interpolation_sql = (
        "prev_cpu + (cpu - prev_cpu) * ((tick - prev_us) / (us - prev_us))"
    )
    return (
        _with_previous_cpu(samples)
        .withColumn("first_tick", ceil_to(interval_start, MINUTE))
        .withColumn(
            "tick",
            F.expr(
                f"explode(if(first_tick <= us, sequence(first_tick, us, {MINUTE}), NULL))"
            ),
        )
        .select(
            "host",
            from_micros("tick").alias("minute_ts"),
            F.expr(f"if(tick = us, cpu, {interpolation_sql})").alias(CPU),
            F.expr("tick != us AS interpolated"),
        )
    )


def downsample_for_chart(
    samples: DataFrame, metric: str = CPU, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Keep the first, last, min and max points per host and period (M4) to preserve a line chart's shape."""
    # Each flag marks the point that minimises its sort expression; ties go to the earliest point.
    sort_exprs = {
        "is_first": "0",
        "is_last": "-(us - period)",
        "is_min": metric,
        "is_max": f"-{metric}",
    }
    selected_points = (
        deduplicate_points(samples, metric)
        .withColumn("period", floor_to("us", duration_to_micros(period)))
        .groupBy("host", "period")
        .agg(
            *[
                F.expr(f"min(struct({sort_expr} AS score, us, {metric}))")
                .dropFields("score")
                .alias(flag)
                for flag, sort_expr in sort_exprs.items()
            ]
        )
    )
    return selected_points.select(
        "*", F.inline(F.array_distinct(F.array(*sort_exprs)))
    ).select(
        "host",
        from_micros("us").alias("ts"),
        metric,
        *[F.expr(f"us = {flag}.us AS {flag}") for flag in sort_exprs],
    )


def summarise_utilisation(samples: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and peak utilisation of each host's CPU, memory and disk."""
    by_resource = F.create_map(
        *[
            col
            for name, usage in plausible_percents().items()
            for col in (F.lit(name), usage)
        ]
    )
    utilisation = filter_valid_times(samples).select(
        "host", F.explode(by_resource).alias("resource", "percent")
    )
    return (
        rank_values(utilisation, ["host", "resource"], "percent", F.floor("percent"))
        .groupBy("host", "resource", "value_count")
        .agg(
            nearest_rank("percent", 50).alias("p50_percent"),
            nearest_rank("percent", 95).alias("p95_percent"),
            F.max("percent").alias("max_percent"),
        )
    )


def aggregate_site_memory(samples: DataFrame, samplers: DataFrame) -> DataFrame:
    """Sum memory per site at 10-minute intervals, using each host's latest point from the last 30 minutes."""
    step_us, forward_fill_ticks = 10 * MINUTE, 3
    gauges = ("ram_total_gb", "ram_used_gb")
    latest_aggs = [
        F.max("us").alias("us"),
        *[F.max_by(name, "us").alias(name) for name in gauges],
    ]
    return (
        deduplicate_points(samples, *gauges)
        .groupBy("host", ceil_to("us", step_us).alias("tick"))
        .agg(*latest_aggs)
        .withColumn(
            "tick",
            F.expr(
                f"explode(sequence(tick, tick + {(forward_fill_ticks - 1) * step_us}, {step_us}))"
            ),
        )
        .groupBy("host", "tick")
        .agg(*latest_aggs)
        .join(samplers, "host", "left")
        .groupBy("site", from_micros("tick").alias("tick_ts"))
        .agg(
            F.count("*").alias("host_count"),
            *[F.sum(name).alias(name) for name in gauges],
        )
    )


def smoothed_cpu(
    samples: DataFrame, half_life: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute a time-based exponentially weighted moving average (EWMA) of each host's CPU load.

    The recurrence unrolls to a sum of per-point contributions, each halved for every elapsed half-life.
    Scaling the inputs by 2 ** (time / half-life) turns this into a running sum that can be computed in
    slices. To avoid overflowing a double, the time origin resets every 512 half-lives (an ``era``), and
    the last 64 half-lives of each era carry over to the next. Older contributions are negligible at
    double precision.
    """
    half_life_us = duration_to_micros(half_life)
    era_us = 512 * half_life_us
    overlap_us = 64 * half_life_us
    contribution_sql = (
        f"cpu * coalesce(-expm1(-ln(2) * (us - prev_us) / {half_life_us}), 1) AS put_in"
    )
    scaled = (
        materialise(
            _with_previous_cpu(samples).selectExpr(
                "host", "us", "cpu", contribution_sql
            )
        )
        .withColumn(
            "era",
            F.explode(
                F.sequence(
                    floor_to("us", era_us), F.col("us") + overlap_us, F.lit(era_us)
                )
            ),
        )
        .withColumn("scale", F.expr(f"power(2, (us - era) / {half_life_us})"))
    )
    return (
        with_running_aggregates(
            scaled, ["host", "era"], {"level": total(F.expr("put_in * scale"))}
        )
        .filter("us >= era")
        .select(
            "host",
            from_micros("us").alias("ts"),
            F.col("cpu").alias(CPU),
            F.expr("level / scale AS smoothed_cpu"),
        )
    )
