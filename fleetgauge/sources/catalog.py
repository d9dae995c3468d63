"""Register batch tables in the session catalog so that SQL users and other jobs can query them."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.commits import BatchTable
from fleetgauge.sources.filesystem import AtomicFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_database(spark: SparkSession, path: str) -> str:
    """Create an empty database at ``path`` to isolate a run from live tables, and return its name."""
    name = f"fleetgauge_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_quote_sql_literal(AtomicFolder(spark, path).uri)}"
    )
    return name


class ExternalTable:
    """An external table over the files of a :class:`BatchTable` partitioned by a single date column.

    No data is copied. Committed batches are registered as new partitions, which is idempotent,
    so the table exposes each row exactly once. An insert could not guarantee that after a crash.
    """

    def __init__(self, table: BatchTable, name: str):
        self._table = table
        self._name = name
        self._spark = table.spark
        (self._date,) = table.partition_by
        schema_ddl = StructType.fromDDL(table.schema).toDDL()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY (batch_id, {self._date}) LOCATION {_quote_sql_literal(table.folder.uri)}"
        )
        metadata = {
            row.col_name: row.data_type
            for row in self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata.get("Location") != table.folder.uri:
            raise ValueError(
                f"{name} already names a table that does not lie at {table.folder.uri}"
            )
        if table.batch_ids:
            self._spark.catalog.recoverPartitions(name)

    def announce(self, batch_id: int) -> None:
        """Register a committed batch's partitions in the catalog."""
        entries = (
            entry.partition("=")
            for entry in self._table.folder.names(f"batch_id={batch_id}")
        )
        dates = [
            "NULL" if day == _NULL_PARTITION else _quote_sql_literal(day)
            for key, _, day in entries
            if key == self._date
        ]
        if dates:
            partition_specs = " ".join(
                f"PARTITION (batch_id = {batch_id}, {self._date} = {day})"
                for day in dates
            )
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
