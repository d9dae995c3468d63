"""Ingest messages from the topic or the staging directory into the sample table."""

from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics.ratio import summarise
from fleetgauge.functions.messages import is_blank
from fleetgauge.functions.times import floor_to
from fleetgauge.operators.samples import with_date
from fleetgauge.operators.shaping import filter_well_formed, decode, rejected
from fleetgauge.operators.trailing import TEN_MINUTES, filter_latest_window
from fleetgauge.schemas import METRIC_FIELDS_DDL, SUMMARY_FIELDS_DDL, TABLE_SCHEMAS
from fleetgauge.sources.catalog import ExternalTable
from fleetgauge.sources.commits import BatchTable
from fleetgauge.sources.tables import rebalance_for_write
from fleetgauge.sources.textfiles import with_exported_hosts
from fleetgauge.streaming.archive import ZoneMappedTable
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached

_OFFSETS_PER_ZONE = 10_000_000
_POSITION_KEYS = ["msg_partition", "msg_offset"]


class TopicCopy(StreamJob):
    """Append a topic's raw messages to ``records`` so they can be audited or replayed after retention expires."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = BatchTable(
            spark, f"{folder}/records", TABLE_SCHEMAS["metric_messages"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append(batch_id, batch)


class _BaseIngest(StreamJob):
    """Append well-formed messages to ``samples``, and malformed ones to ``rejects`` with a rejection reason."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        message_col: str,
        lineage_schema: str,
        record_schema: str,
    ):
        super().__init__(spark, folder)
        self._message = message_col
        schema = f"{lineage_schema}, host STRING, ts_text STRING, ts TIMESTAMP_NTZ, {METRIC_FIELDS_DDL}, sample_date DATE"
        self.samples = BatchTable(
            spark, f"{folder}/samples", schema, partition_by=["sample_date"]
        )
        self.rejects = BatchTable(
            spark, f"{folder}/rejects", f"{record_schema}, reason STRING"
        )
        self.compacted = BatchTable(
            spark, f"{folder}/compacted", schema, partition_by=["sample_date"]
        )
        self._name: ExternalTable | None = None

    def named(self, table: str | None) -> Self:
        """Expose ``samples``, including earlier batches, as the catalog table ``table``, if given."""
        self._name = ExternalTable(self.samples, table) if table else None
        return self

    def compact(self) -> None:
        """Compact new samples into fewer, larger files in ``compacted``. Safe to run concurrently with the stream."""
        self.compacted.absorb(self.samples)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Only rejects need the raw payload, so avoid caching it for valid rows.
        reject_payload = F.when(F.isnotnull("reason"), F.col(self._message))
        with cached(
            with_date(decode(batch, self._message)).withColumn(
                self._message, reject_payload
            )
        ) as decoded:
            self.samples.append(
                batch_id,
                rebalance_for_write(filter_well_formed(decoded), ["sample_date"]),
            )
            self.rejects.append(batch_id, rejected(decoded))
        if self._name is not None:
            self._name.announce(batch_id)


class TopicIngest(_BaseIngest):
    """Ingest each record of a single topic exactly once. Samples with an invalid timestamp get a null ``ts``.

    Redelivered records are deduplicated by partition and offset, however late they arrive.
    The Kafka source never repeats a record, so use ``may_repeat=False`` with it to skip deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str, may_repeat: bool = True):
        lineage_schema = "msg_partition BIGINT, msg_offset BIGINT"
        super().__init__(
            spark, folder, "msg_value", lineage_schema, TABLE_SCHEMAS["metric_messages"]
        )
        position_schema = f"{lineage_schema}, zone BIGINT"
        self._taken = (
            ZoneMappedTable(
                spark, f"{folder}/positions", position_schema, "zone", "msg_offset"
            )
            if may_repeat
            else None
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._taken is not None:
            zone = F.xxhash64(
                "msg_partition", floor_to("msg_offset", _OFFSETS_PER_ZONE)
            )
            processed_offsets = self._taken.add(
                batch_id, batch.withColumn("zone", zone)
            )
            batch = batch.dropDuplicates(_POSITION_KEYS).join(
                processed_offsets, _POSITION_KEYS, "left_anti"
            )
        super().store(batch, batch_id)


class FileIngest(_BaseIngest):
    """Ingest the staging directory's ``stream_lines``, processing each file once.

    Hosts are restored for replayed exports. A packed table contains no exports, so use
    ``may_hold_exports=False`` with it to skip the lookup.
    """

    def __init__(self, spark: SparkSession, folder: str, may_hold_exports: bool = True):
        super().__init__(
            spark,
            folder,
            "line",
            "file_path STRING",
            "file_path STRING, host STRING, line STRING",
        )
        self._may_hold_exports = may_hold_exports

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = with_exported_hosts(batch) if self._may_hold_exports else batch
        super().store(lines.filter(~is_blank("line")), batch_id)


class TopicSummary(TopicIngest):
    """Ingest the topic and append a summary after each batch, treating all hosts as one series.

    Each summary records the oldest batch with a row in its window. The window only moves forward,
    so the next summary can skip all earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        may_repeat: bool = True,
        length: timedelta = TEN_MINUTES,
    ):
        super().__init__(spark, folder, may_repeat)
        self._length = length
        self.summaries = BatchTable(
            spark, f"{folder}/summaries", f"{SUMMARY_FIELDS_DDL}, oldest_batch BIGINT"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        previous_summary = self.summaries.read(batch_id - 1, batch_id - 1).first()
        recent_samples = self.samples.read(
            previous_summary.oldest_batch if previous_summary else batch_id, batch_id
        )
        window_samples = filter_latest_window(recent_samples, length=self._length)
        self.summaries.append(
            batch_id,
            summarise(window_samples, (), F.min("batch_id").alias("oldest_batch")),
        )

    def current(self) -> DataFrame:
        """Return the latest summary, or an empty DataFrame if no sample has a valid timestamp yet."""
        return self.summaries.read(max(self.summaries.batch_ids, default=0)).drop(
            "oldest_batch", "batch_id"
        )
