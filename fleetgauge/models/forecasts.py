"""Per-host forecasts, fitted with aggregates: tomorrow's CPU load, and when a disk will be full."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, HOUR, from_micros, to_micros
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.samples import compute_slot_means, with_time
from fleetgauge.operators.trailing import filter_latest_window
from fleetgauge.schemas import CPU
from fleetgauge.sources.tables import create_table
from fleetgauge.workspace import materialise

_DAILY_SEASONALITY_EXPR = "sine_weight * sine + cosine_weight * cosine"
_RIDGE_PENALTIES = (1.0, 3.0, 10.0)
_LEVEL_HOURS = (4, 8, 16, 24)


def fit_disk_trends(
    samples: DataFrame,
    history: timedelta = timedelta(hours=48),
    min_points: int = 10,
    flat_slope: float = 0.001,
) -> DataFrame:
    """The least-squares trend of each host's free disk space and, if it falls, the days until none is left."""
    slope = F.col("slope_gb_per_day")
    free_space = with_time(samples.filter("disk_free_gb >= 0")).select(
        "host", "ts", "disk_free_gb"
    )
    return (
        filter_latest_window(free_space, ["host"], history)
        .groupBy("host", "anchor_ts", "ts")
        .agg(F.max("disk_free_gb").alias("free_gb"))
        .groupBy("host", F.col("anchor_ts").alias("last_ts"))
        .agg(
            F.count("*").alias("point_count"),
            F.max_by("free_gb", "ts").alias("free_gb"),
            F.regr_slope(
                "free_gb", (to_micros("ts") - to_micros("anchor_ts")) / DAY
            ).alias("slope_gb_per_day"),
        )
        .filter(F.col("point_count") >= min_points)
        .withColumn(
            "slope_gb_per_day", F.when(F.abs(slope) < flat_slope, 0.0).otherwise(slope)
        )
        .withColumn("days_to_full", F.when(slope < 0, F.col("free_gb") / -slope))
    )


def compute_hourly_loads(samples: DataFrame) -> DataFrame:
    """Each host's ``mean`` of its possible CPU values per clock hour, the ``slot``."""
    return compute_slot_means(samples.filter(F.col(CPU).between(0, 100)), CPU, HOUR)


def _with_time_of_day(hours: DataFrame) -> DataFrame:
    angle = f"2 * pi() * pmod(slot, {DAY}) / {DAY}"
    return hours.selectExpr("*", f"sin({angle}) AS sine", f"cos({angle}) AS cosine")


def fit_load_models(
    loads: DataFrame, ridges: Sequence[float], level_hours: Sequence[int]
) -> DataFrame:
    """Fit each host's log load as a level plus a daily sine wave, once for each combination of settings.

    The wave is a ridge regression over all hours, which flattens it for hosts seen only briefly.
    The level is the median of the latest hours, so it follows a deployment but not one bad hour.
    """
    settings = {
        "ridge": F.explode(F.lit(list(ridges))),
        "level_hours": F.explode(F.lit(list(level_hours))),
    }
    for name, choices in settings.items():
        loads = loads.withColumn(name, choices)
    host = Window.partitionBy("host", *settings)
    scatter = {
        f"{a}_{b}": F.covar_pop(a, b).over(host) * F.count("*").over(host)
        + (F.col("ridge") if a == b else 0)
        for a, b in (
            ("sine", "sine"),
            ("cosine", "cosine"),
            ("sine", "cosine"),
            ("sine", "y"),
            ("cosine", "y"),
        )
    }
    determinant = "(sine_sine * cosine_cosine - sine_cosine * sine_cosine)"
    return (
        _with_time_of_day(loads.withColumn("y", F.log1p("mean")))
        .withColumns(
            {**scatter, "recency": F.row_number().over(host.orderBy(F.desc("slot")))}
        )
        .selectExpr(
            "*",
            f"(sine_y * cosine_cosine - cosine_y * sine_cosine) / {determinant} AS sine_weight",
            f"(cosine_y * sine_sine - sine_y * sine_cosine) / {determinant} AS cosine_weight",
        )
        .groupBy("host", *settings, "sine_weight", "cosine_weight")
        .agg(
            F.expr(
                f"median(if(recency <= level_hours, y - ({_DAILY_SEASONALITY_EXPR}), NULL)) AS level"
            ),
            F.avg("mean").alias("baseline_cpu"),
        )
    )


def predict_loads(hours: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``forecast_cpu`` and ``baseline_cpu``, the plain mean, to each ``host`` and ``slot`` with a model."""
    forecast = F.expr(
        f"least(greatest(expm1(level + {_DAILY_SEASONALITY_EXPR}), 0), 100)"
    )
    return null_safe_join(_with_time_of_day(hours), models, ["host"]).withColumn(
        "forecast_cpu", forecast
    )


def _train_test_split(loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    newest = F.col("slot") > loads.agg(F.max("slot")).scalar() - DAY
    return loads.filter(~newest), loads.filter(newest)


def fit_tuned_models(loads: DataFrame) -> DataFrame:
    """One model per host, with the settings that best forecast the last 24 hours of ``loads`` from those before.

    A tie, or a history too short to tell, goes to the smoothest settings.
    """
    earlier, last_day = _train_test_split(loads)
    trials = predict_loads(
        last_day, fit_load_models(earlier, _RIDGE_PENALTIES, _LEVEL_HOURS)
    )
    errors = trials.groupBy("ridge", "level_hours").agg(
        F.expr("round(avg(abs(forecast_cpu - mean)), 9) AS error")
    )
    best = (
        errors.orderBy("error", F.desc("ridge"), F.desc("level_hours"))
        .drop("error")
        .first()
    )
    ridge, level_hours = best or (max(_RIDGE_PENALTIES), max(_LEVEL_HOURS))
    return fit_load_models(loads, [ridge], [level_hours])


def backtest_load_forecast(samples: DataFrame, model_table: str) -> DataFrame:
    """Tune and fit on all but the newest 24 hours, store the models in a new table, and forecast those hours."""
    history, held_out = _train_test_split(materialise(compute_hourly_loads(samples)))
    models = create_table(fit_tuned_models(history), model_table)
    tested = predict_loads(held_out, models).withColumnRenamed("mean", "actual_cpu")

    errors = tested.selectExpr(
        "avg(abs(forecast_cpu - actual_cpu))", "avg(abs(baseline_cpu - actual_cpu))"
    ).first()
    print(f"Mean absolute error: model {errors[0]}, baseline {errors[1]}")
    return tested.select(
        "host", from_micros("slot").alias("hour_start"), "actual_cpu", "forecast_cpu"
    )
