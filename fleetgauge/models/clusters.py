"""K-means clustering of hosts by mean CPU, memory and disk usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.signals import RESOURCES, percents
from fleetgauge.functions.columns import named
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.workspace import cached, materialise

_MEANS = [f"{name}_percent" for name in RESOURCES]

# A standard deviation across hosts below this threshold is just floating-point error.
_MIN_STDDEV = 1e-9


def build_host_profiles(samples: DataFrame) -> DataFrame:
    """Compute each host's mean CPU, memory and disk usage over the samples that report all three."""
    valid_samples = (
        filter_valid_times(samples)
        .select("host", *named(percents()))
        .dropna(subset=RESOURCES)
    )
    return valid_samples.groupBy("host").agg(
        *[F.avg(name).alias(mean_col) for name, mean_col in zip(RESOURCES, _MEANS)]
    )


def cluster_hosts(
    samples: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each host's profile and ``cluster_no`` from the lowest-cost k-means run on standardised means."""
    profiles = materialise(build_host_profiles(samples))
    stddevs = (
        profiles.agg(*[F.stddev_pop(name).alias(name) for name in _MEANS])
        .first()
        .asDict()
    )
    scaled = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled:
        return profiles.withColumn("cluster_no", F.lit(0))

    hosts = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-3, predictionCol="cluster_no")
    with cached(hosts):
        best_model = min(
            (kmeans.setSeed(seed).fit(hosts) for seed in range(num_runs)),
            key=lambda m: m.summary.trainingCost,
        )
    return best_model.transform(hosts).drop("features")
