"""Base class for streaming jobs, covering the job directory, triggers and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.schemas import DEFAULT_INTERVAL_S
from fleetgauge.sources.filesystem import AtomicFolder

# Without a watermark, state is never evicted, so keep it off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHECKPOINT = "_checkpoint"


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query copies them on startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains its tables in ``folder``.

    The checkpoint is stored in the same directory because the tables depend on its batch IDs.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent under full or partial replay."""

    def start(
        self,
        stream: DataFrame,
        interval_s: int = DEFAULT_INTERVAL_S,
        once: bool = False,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval_s`` seconds or, with ``once``, process all available data and stop."""
        may_be_replay = _CHECKPOINT in AtomicFolder(self.spark, self.folder).names()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # Tables skip batches already committed, but state only advances when a batch is read, so force a read.
                batch.write.format("noop").mode("append").save()
                may_be_replay = False
            self.store(batch, batch_id)

        trigger = (
            {"availableNow": True}
            if once
            else {"processingTime": f"{interval_s} seconds"}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _default_state_store_settings(stream.sparkSession):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=f"{self.folder}/{_CHECKPOINT}"
            )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, blocking until it has been written."""
        self.start(stream, once=True).awaitTermination()
        return self
