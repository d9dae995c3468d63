"""Null-safe joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fleetgauge.workspace import materialise

BROADCAST_SETTING = "spark.fleetgauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT_SETTING = "spark.fleetgauge.rowsPerLane"
DEFAULT_ROWS_PER_SALT = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Return an upper bound on the size in bytes of a value in a Spark row."""
    if isinstance(dtype, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(dtype, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        data_bytes = _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(dtype, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(0).cast("long"),
        )
    else:
        return F.lit(16)
    return 16 + F.coalesce(data_bytes, F.lit(0))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within ``spark.fleetgauge.broadcastBytes``. Runs one Spark job."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in table.schema
    )
    ((total_bytes,),) = table.select(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= max_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialised table if it is within the broadcast threshold."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the large ``rows`` DataFrame to a stored or materialised lookup ``table`` with few rows per key.

    A table within the broadcast threshold is broadcast to avoid shuffling ``rows``. A larger one is
    joined with :func:`salted_join`.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, counts)


def _partition_salt(num_salts: Column) -> Column:
    # A row hash would give exact duplicates the same salt, and they compress too well for AQE to
    # detect the skew. The partition ID separates them and is stable across task retries.
    return F.pmod(F.spark_partition_id(), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each skewed key in proportion to its row count.

    Only the rows of ``table`` with skewed keys are replicated. If the list of skewed keys is itself too
    large to broadcast, every key is salted and ``table`` is replicated for the salt values in use.

    Pass ``counts``, the keys of ``rows`` with their ``row_count``, to save a scan if it is already
    available. It may omit non-skewed keys, but must include skewed keys that have no match in ``table``.
    """
    rows_per_salt = int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    salt_counts = counts.select(
        *keys, F.ceil(F.col("row_count") / rows_per_salt).alias("_lanes")
    )
    skewed_keys = materialise(salt_counts.filter("_lanes > 1"))
    if fits_broadcast(skewed_keys):
        num_salts = F.coalesce("_lanes", F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                null_safe_join(df, F.broadcast(skewed_keys), keys, "left")
                .withColumn("_lane", salt)
                .drop("_lanes")
            )

        salted = with_salt(rows, _partition_salt(num_salts))
        replicated = with_salt(table, _explode_salts(num_salts))
    else:
        ((max_salts,),) = skewed_keys.select(
            F.coalesce(F.max("_lanes"), F.lit(1))
        ).collect()
        salted = materialise(
            rows.withColumn("_lane", _partition_salt(F.lit(max_salts)))
        )
        replicated = null_safe_join(
            salted.select(*keys, "_lane").distinct(), table, keys
        )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def stream_lookup(
    stream: DataFrame, table: DataFrame, keys: Sequence[str], num_salts: int = 32
) -> DataFrame:
    """Run a left :func:`lookup` on a stream. Skew is unknown, so salting uses ``num_salts`` for every key."""
    if fits_broadcast(table):
        return null_safe_join(stream, F.broadcast(table), keys, "left")
    salted = stream.withColumn("_lane", _partition_salt(F.lit(num_salts)))
    replicated = table.withColumn("_lane", _explode_salts(F.lit(num_salts)))
    return null_safe_join(salted, replicated, [*keys, "_lane"], "left").drop("_lane")
