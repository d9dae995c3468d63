"""Partition sizing by input volume, for steps whose data is much larger in memory than on disk.

Spark assigns up to 128 MB of compressed input to each task and caps the number of shuffle partitions.
These helpers scale the task count with the input so that task size stays bounded.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.filesystem import AtomicFolder

BYTES_PER_TASK_SETTING = "spark.fleetgauge.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 16 * 2**20

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Row-based shuffle data compresses less well than columnar files. AQE coalesces any small partitions.
_SHUFFLE_EXPANSION_FACTOR = 3


def _bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK)))


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate one partition per ``spark.fleetgauge.bytesPerTask``, and at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size_bytes / _bytes_per_task(spark)),
    )


def _stored_bytes(df: DataFrame) -> int:
    get_folder = cache(partial(AtomicFolder, df.sparkSession))
    path_parts = (unquote(uri).rpartition("/") for uri in df.inputFiles())
    return sum(get_folder(parent).size(name) for parent, _, name in path_parts)


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and adaptive shuffle partitioning for the input file size of ``df``.

    Overrides apply to the session of ``df``. Settings that already produce smaller tasks are left unchanged.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    target_bytes = _bytes_per_task(spark)
    overrides = {
        key: target_bytes
        for key in _SIZE_SETTINGS
        if parse_bytes(spark.conf.get(key)) > target_bytes
    }
    num_partitions = estimate_partition_count(
        spark, _SHUFFLE_EXPANSION_FACTOR * _stored_bytes(df)
    )
    if num_partitions > int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_PARTITIONS_SETTING] = num_partitions

    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
