"""Table I/O for Parquet paths and catalog tables, such as Hive tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetgauge.schemas import TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 512 * 2**20


def _is_path(location: str) -> bool:
    return "/" in location


def read_table(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. A location containing a slash is a path, for which ``schema`` skips schema inference."""
    if not _is_path(location):
        return spark.table(location)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        location
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows by table partition before a write, splitting skewed partitions across tasks.

    Splitting requires adaptive query execution, so ``df`` is returned unchanged if it is disabled.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *partition_by) if aqe_enabled else df


def append_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``df``, creating the table if it does not exist, and return the full table."""
    spark, schema = df.sparkSession, df.schema
    if partition_by:
        df = rebalance_for_write(df, partition_by)
    if _is_path(location):
        df.write.parquet(location, mode="append", partitionBy=list(partition_by))
    elif spark.catalog.tableExists(location):
        df.select(*spark.table(location).columns).write.insertInto(location)
    else:
        df.write.saveAsTable(location, mode="append", partitionBy=list(partition_by))
    return read_table(spark, location, schema)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Return an input table's path as a glob, the only form in which a streaming source accepts a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def build_rate_limited_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that caps each micro-batch at ``max_files`` or, by default, a byte limit per core."""
    if max_files is not None:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return (
        build_rate_limited_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(stream_path(data_dir, name))
    )
