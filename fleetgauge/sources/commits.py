"""Parquet tables with atomic, idempotent writes.

Each write has a numeric ID, such as a micro-batch ID, and is committed as one subdirectory. Writes
with an already committed ID are skipped. A table supports one writer at a time, and each instance
sees a snapshot of the table taken at construction, plus its own writes.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.joins import null_safe_join
from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.sources.tables import rebalance_for_write


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


class BatchFolders:
    """An append-only directory with one ``batch_id=N`` subdirectory per batch, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = AtomicFolder(spark, path)
        matches = (
            re.fullmatch(r"batch_id=(\d+)", name) for name in self.folder.names()
        )
        self.batch_ids = {int(match[1]) for match in matches if match}

    def write_once(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a temporary path and commit the batch, unless it is already committed."""
        if batch_id not in self.batch_ids:
            with self.folder.publishing(f"batch_id={batch_id}") as temp_path:
                write_fn(temp_path)
            self.batch_ids.add(batch_id)


class BatchTable(BatchFolders):
    """An append-only table. Any Parquet reader sees it as partitioned by ``batch_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self.columns = StructType.fromDDL(schema).names
        self.schema = f"{schema}, batch_id BIGINT"

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as one batch, selecting only the table's columns."""
        self.write_once(
            batch_id,
            df.select(*self.columns).write.partitionBy(self.partition_by).parquet,
        )

    def absorb(self, source: "BatchTable") -> None:
        """Compact new batches from ``source`` into one batch of large files, stored under their highest ID.

        Streaming jobs write small files every few seconds; run this periodically and query the compacted copy.
        """
        last_batch_id = max(self.batch_ids, default=-1)
        new_batch_ids = [n for n in sorted(source.batch_ids) if n > last_batch_id]
        if new_batch_ids:
            self.append(
                max(new_batch_ids),
                rebalance_for_write(
                    source.read_batches(new_batch_ids), self.partition_by
                ),
            )

    def read(self, first_id: int = 0, last_id: int | None = None) -> DataFrame:
        """Read batches ``first_id`` to ``last_id`` inclusive, with a ``batch_id`` column."""
        return self.read_batches(
            n
            for n in self.batch_ids
            if first_id <= n and (last_id is None or n <= last_id)
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches with a ``batch_id`` column, without listing files in other batches."""
        root = self.folder.path
        paths = [f"{root}/batch_id={n}" for n in sorted(batch_ids)]
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        )


class UpsertTable:
    """A merge-on-read table with upserts by key, at a cost proportional to the size of the change.

    Each version is either a snapshot (``full-N``) or a delta (``delta-N``) with replacement rows for
    the changed keys. Reads merge the deltas into the latest snapshot. Once at least ``fold_after``
    deltas total a quarter or more of the snapshot's size, the next write compacts them into a new
    snapshot. This bounds both read and write amplification. Files are sorted by the key
    ``sort_by``, if given, so that filters on it can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = 16,
        sort_by: str = "",
    ):
        self.spark = spark
        self._sort_by = sort_by
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, _version BIGINT, _removed BOOLEAN"
        self._keys = list(keys)
        self._fold_after = fold_after
        self._folder = AtomicFolder(spark, path)
        matches = (
            re.fullmatch(r"(full|delta)-(\d+)", name) for name in self._folder.names()
        )
        self._kinds = {int(match[2]): match[1] for match in matches if match}
        self._size = cache(self._folder.size)

    @property
    def versions(self) -> list[int]:
        """The committed version numbers, oldest first."""
        return sorted(self._kinds)

    @property
    def next_version(self) -> int:
        """The next version number, for writes without an externally assigned ID."""
        return max(self._kinds, default=-1) + 1

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``where`` is pushed down to the scan of every version and must reference only key columns.
        """
        active = self._live(before)
        base_df = self._scan(active[:1]).filter(where)
        return (
            base_df.select(*self.columns)
            if len(active) < 2
            else self._overlay(base_df, self._scan(active[1:]).filter(where))
        )

    def matching(
        self,
        df: DataFrame,
        keys: Sequence[str],
        before: int | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``df`` on ``keys``, using a null-safe semi join."""
        return null_safe_join(
            self.read(before, where), df.select(*keys).distinct(), keys, "left_semi"
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._write(version, "full", self._stamp(version, df))

    def upsert(self, version: int, df: DataFrame, remove: Column | None = None) -> None:
        """Replace all stored rows for the keys in ``df``, treating rows that match ``remove`` as tombstones."""
        active = self._live(version)
        changes_df = self._stamp(version, df, remove)
        if not active:
            self._write(version, "full", changes_df.filter("NOT _removed"))
        elif not self._due_for_folding(active[0], active[1:]):
            self._write(version, "delta", changes_df)
        else:
            self.replace(
                version,
                self._overlay(
                    self._scan(active[:1]),
                    self._scan(active[1:]).unionByName(changes_df),
                ),
            )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, which can be deleted once no reader is using them."""
        return [self._path(version) for version in self.versions[: -len(self._live())]]

    def _live(self, before: int | None = None) -> list[int]:
        versions = [n for n in self.versions if before is None or n < before]
        base_version = max((n for n in versions if self._kinds[n] == "full"), default=0)
        return [n for n in versions if n >= base_version]

    def _name(self, version: int) -> str:
        return f"{self._kinds[version]}-{version}"

    def _path(self, version: int) -> str:
        return f"{self._folder.path}/{self._name(version)}"

    def _due_for_folding(
        self, base_version: int, delta_versions: Sequence[int]
    ) -> bool:
        if len(delta_versions) < self._fold_after:
            return False
        return 4 * sum(self._size(self._name(n)) for n in delta_versions) >= self._size(
            self._name(base_version)
        )

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*map(self._path, versions))

    def _stamp(
        self, version: int, df: DataFrame, remove: Column | None = None
    ) -> DataFrame:
        is_removed = F.lit(False) if remove is None else remove.eqNullSafe(True)
        return df.select(
            *self.columns,
            F.lit(version).cast("long").alias("_version"),
            is_removed.alias("_removed"),
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_versions_df = changes_df.groupBy(*self._keys).agg(
            F.max("_version").alias("_newest")
        )
        return (
            null_safe_join(
                base_df.unionByName(changes_df), latest_versions_df, self._keys, "left"
            )
            .filter("_version = coalesce(_newest, _version) AND NOT _removed")
            .select(*self.columns)
        )

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        if version in self._kinds:
            return
        if version < self.next_version:
            raise ValueError(
                f"version {version} is older than the newest in {self._folder.path}"
            )
        with self._folder.publishing(f"{kind}-{version}") as temp_path:
            (
                df.sortWithinPartitions(self._sort_by) if self._sort_by else df
            ).write.parquet(temp_path)
        self._kinds[version] = kind
