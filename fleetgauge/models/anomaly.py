"""Anomaly scoring by Mahalanobis distance from each host's baseline CPU, memory and disk usage."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.signals import RESOURCES, percents
from fleetgauge.functions.columns import named
from fleetgauge.functions.times import from_micros
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.samples import deduplicate_points
from fleetgauge.schemas import CPU


def build_usage_vectors(samples: DataFrame) -> DataFrame:
    """Return ``cpu``, ``ram`` and ``disk`` usage percentages for each point that has all three."""
    points = deduplicate_points(
        samples, CPU, "ram_used_gb", "ram_total_gb", "disk_used_gb", "disk_total_gb"
    )
    return points.select(
        "host", from_micros("us").alias("ts"), *named(percents())
    ).dropna(subset=RESOURCES)


def fit_host_models(vectors: DataFrame, min_vectors: int = 30) -> DataFrame:
    """Compute each host's mean and covariance. Adding 1 to every variance keeps the matrix non-singular."""
    moments = [
        "count(*) AS vector_count",
        *[f"avg({name}) AS mean_{name}" for name in RESOURCES],
        *[f"var_pop({name}) + 1 AS var_{name}" for name in RESOURCES],
        *[f"covar_pop({a}, {b}) AS cov_{a}_{b}" for a, b in combinations(RESOURCES, 2)],
    ]
    return (
        vectors.groupBy("host")
        .agg(*map(F.expr, moments))
        .filter(F.col("vector_count") >= min_vectors)
    )


def score_vectors(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each vector's squared Mahalanobis distance under its host's stored model.

    To avoid inverting the covariance matrix, each resource is conditioned on the preceding ones and
    contributes its squared residual divided by its residual variance.
    """
    return (
        lookup(vectors, models, ["host"])
        .selectExpr(
            "*",
            "cpu - mean_cpu AS cpu_rest",
            "var_ram - cov_cpu_ram * cov_cpu_ram / var_cpu AS ram_var_rest",
            "cov_ram_disk - cov_cpu_ram * cov_cpu_disk / var_cpu AS cov_rest",
        )
        .selectExpr(
            "*", "ram - mean_ram - cov_cpu_ram / var_cpu * cpu_rest AS ram_rest"
        )
        .selectExpr(
            "*",
            "disk - mean_disk - cov_cpu_disk / var_cpu * cpu_rest - cov_rest / ram_var_rest * ram_rest AS disk_rest",
            "var_disk - cov_cpu_disk * cov_cpu_disk / var_cpu - cov_rest * cov_rest / ram_var_rest AS disk_var_rest",
        )
        .selectExpr(
            "host",
            "ts",
            "cpu_rest * cpu_rest / var_cpu + ram_rest * ram_rest / ram_var_rest"
            " + disk_rest * disk_rest / disk_var_rest AS anomaly_score",
        )
    )
