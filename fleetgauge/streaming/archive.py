"""Stream history for jobs that match new rows against related rows of any age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import null_safe_join
from fleetgauge.sources.commits import BatchTable, UpsertTable


class ZoneMappedTable:
    """An append-only table with a zone map of the batches containing each value of a coarse ``zone_col``.

    Related rows must share a zone, such as a clock hour, and the value of the ``span`` column if given.
    An index table stores each batch's min/max ``span`` per zone, so a batch only reads earlier batches
    whose ranges overlap its own. As long as the ranges keep advancing, no earlier batch is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        zone_col: str,
        span: str | None = None,
    ):
        self._table = BatchTable(spark, path, schema)
        self._zone = zone_col
        self._span = span or zone_col
        index_schema = "zone BIGINT, batch_id BIGINT, low BIGINT, high BIGINT"
        self._index = UpsertTable(
            spark, f"{path}-index", index_schema, ["zone", "batch_id"], sort_by="zone"
        )

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch and return a superset of the related rows from earlier batches."""
        self._table.append(batch_id, df.sortWithinPartitions(self._zone))
        by_zone = self._table.read_batches([batch_id]).groupBy(
            F.col(self._zone).alias("zone"), "batch_id"
        )
        self._index.upsert(
            batch_id,
            by_zone.agg(
                F.min(self._span).alias("low"), F.max(self._span).alias("high")
            ),
        )
        ranges = (
            self._index.read()
            .filter(F.col("batch_id") == batch_id)
            .selectExpr("zone", "low AS a", "high AS b")
        )
        overlaps = (
            self._index.read(before=batch_id)
            .join(ranges, "zone")
            .filter("low <= b AND a <= high")
        )
        ((overlap_batch_ids, overlap_zones),) = overlaps.agg(
            F.collect_set("batch_id"), F.collect_set("zone")
        ).collect()
        return self._table.read_batches(overlap_batch_ids).filter(
            F.col(self._zone).isin(overlap_zones)
        )

    def add_and_gather(
        self, batch_id: int, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append a batch and return its rows plus all earlier rows that match on ``keys``."""
        history = self.add(batch_id, df)
        batch = self._table.read_batches([batch_id])
        return batch.unionByName(
            null_safe_join(history, batch.select(*keys).distinct(), keys, "left_semi")
        ).drop("batch_id")
