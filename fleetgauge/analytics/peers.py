"""Peer comparisons between hosts in the same service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, from_micros
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.quantiles import median, rank_values
from fleetgauge.operators.samples import compute_slot_means
from fleetgauge.schemas import CPU
from fleetgauge.workspace import materialise

MIN_SHARED_SLOTS = 12

# A series with a range below this is treated as constant, so its correlation is undefined.
FLAT_RANGE_TOLERANCE = 1e-9


def compute_service_loads(
    samples: DataFrame, samplers: DataFrame, slot_width: int
) -> DataFrame:
    """Compute the mean CPU load (``host_cpu``) per time ``slot`` for each host that belongs to a service."""
    services = samplers.select("host", "service_name").filter(
        "service_name IS NOT NULL"
    )
    return (
        compute_slot_means(samples, CPU, slot_width)
        .withColumnRenamed("mean", "host_cpu")
        .join(services, "host")
    )


def find_peer_outliers(
    samples: DataFrame,
    samplers: DataFrame,
    min_deviation: float = 40.0,
    min_peers: int = 3,
) -> DataFrame:
    """Return hosts and 10-minute slots whose load differs from the service median by more than ``min_deviation``."""
    keys = ["service_name", "slot"]
    loads = materialise(compute_service_loads(samples, samplers, 10 * MINUTE))
    medians = (
        rank_values(loads, keys, "host_cpu", F.floor("host_cpu"))
        .filter(F.col("value_count") >= min_peers)
        .groupBy(*keys, F.col("value_count").alias("peer_count"))
        .agg(median("host_cpu").alias("median_cpu"))
    )
    return (
        lookup(loads, materialise(medians), keys)
        .filter(F.expr("round(abs(host_cpu - median_cpu), 6)") > min_deviation)
        .select(
            "host",
            from_micros("slot").alias("slot_start"),
            "service_name",
            "host_cpu",
            "median_cpu",
            "peer_count",
        )
    )


def compute_service_correlation(samples: DataFrame, samplers: DataFrame) -> DataFrame:
    """Correlate each host's 5-minute CPU load with the mean of the other hosts in its service.

    This identifies the hosts that share the service's workload using one row per host, whereas a
    pairwise comparison would grow quadratically with the number of hosts.
    """
    keys = ["service_name", "slot"]
    loads = materialise(compute_service_loads(samples, samplers, 5 * MINUTE))
    service_totals = loads.groupBy(*keys).agg(
        F.count("*").alias("hosts"), F.sum("host_cpu").alias("pooled_cpu")
    )
    has_variance = f"least(max(host_cpu) - min(host_cpu), max(others_cpu) - min(others_cpu)) >= {FLAT_RANGE_TOLERANCE}"
    pearson = "try_divide(covar_pop(host_cpu, others_cpu), stddev_pop(host_cpu) * stddev_pop(others_cpu))"
    return (
        lookup(loads, materialise(service_totals.filter("hosts > 1")), keys)
        .withColumn("others_cpu", F.expr("(pooled_cpu - host_cpu) / (hosts - 1)"))
        .groupBy("host", "service_name")
        .agg(
            F.count("*").alias("shared_slots"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
        .filter(F.col("shared_slots") >= MIN_SHARED_SLOTS)
    )
