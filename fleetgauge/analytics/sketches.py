"""Fleet-wide approximate quantiles and distinct counts from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, floor_to, from_micros
from fleetgauge.operators.samples import filter_valid_times, with_date
from fleetgauge.schemas import CPU

QUANTILE_METRICS = (CPU, "ram_free_gb", "disk_free_gb")


def estimate_daily_quantiles(
    samples: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each metric's daily fleet-wide p50, p95 and p99, within a relative rank error of ``rank_error``."""
    quantiles = F.percentile_approx("value", [0.5, 0.95, 0.99], round(1 / rank_error))
    return (
        with_date(filter_valid_times(samples))
        .unpivot("sample_date", list(metrics), "metric_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("sample_date", "metric_name")
        .agg(F.count("*").alias("value_count"), quantiles.alias("q"))
        .selectExpr(
            "sample_date",
            "metric_name",
            "value_count",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )


def build_hourly_host_sketches(samples: DataFrame, precision: int = 14) -> DataFrame:
    """Return each hour's row count and a HyperLogLog sketch of its hosts with ``2 ** precision`` registers."""
    # Sketches ignore nulls and empty strings, so hash the host name to count those too.
    host_hash = F.xxhash64(F.isnull("host"), "host")
    return (
        filter_valid_times(samples)
        .groupBy(from_micros(floor_to("us", HOUR)).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(host_hash, precision).alias("hosts"),
        )
    )


def estimate_active_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per hour and per trailing 24 hours. An hour may have multiple sketches."""
    exploded_sketches = sketches.selectExpr("*", "explode(sequence(0, 23)) AS age")
    return (
        exploded_sketches.groupBy(
            F.expr("hour_start + make_dt_interval(0, age) AS hour_start")
        )
        .agg(
            F.expr("sum(row_count) FILTER (WHERE age = 0) AS row_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(hosts) FILTER (WHERE age = 0)) AS hosts_in_hour"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(hosts)) AS hosts_in_day"),
        )
        .filter("row_count IS NOT NULL")
    )
