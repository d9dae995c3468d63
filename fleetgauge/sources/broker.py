"""Message brokers backed by Kafka or a directory of Parquet files.

Records have no key, so a high-volume host's records are spread across all partitions. The host is sent in a header.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.messages import encode_message
from fleetgauge.functions.times import from_micros
from fleetgauge.schemas import DEFAULT_TOPIC, METRICS, TABLE_SCHEMAS
from fleetgauge.sources.commits import BatchTable
from fleetgauge.sources.tables import build_rate_limited_reader

KAFKA_SINK_SCHEMA = "topic STRING, key BINARY, value BINARY, headers ARRAY<STRUCT<key STRING, value BINARY>>"
POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")


@dataclass(frozen=True)
class Subscription:
    """Subscription settings for a new consumer. A restarted consumer resumes from its checkpoint.

    ``start`` is 'earliest', 'latest' (Kafka only) or a mapping of partition to starting offset.
    ``batch_limit`` caps the records (Kafka) or files (directory) per micro-batch.
    """

    topic: str = DEFAULT_TOPIC
    start: str | Mapping[int, int] = "earliest"
    batch_limit: int | None = None


def to_kafka_records(
    samples: DataFrame, topic: Column | str = DEFAULT_TOPIC
) -> DataFrame:
    """Convert each sample to a record for Spark's Kafka sink. A string ``topic`` is treated as a literal."""
    metric_cols = [name for name in METRICS if name in samples.columns]
    host_header = F.struct(
        F.lit("host").alias("key"), F.col("host").cast("binary").alias("value")
    )
    return samples.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_message("ts", metric_cols).cast("binary").alias("value"),
        F.array(host_header).alias("headers"),
    )


def _header_host() -> Column:
    return F.expr(
        "CAST(try_element_at(filter(headers, h -> h.key = 'host'), -1).value AS STRING) AS host"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``metric_messages`` schema, with ``broker_ts`` in UTC."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_micros(F.unix_micros("timestamp")).alias("broker_ts"),
        _header_host(),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires ``spark-sql-kafka``; ``options`` are passed to its source and sink."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def source_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the Kafka source options for a subscription."""
        start = subscription.start
        options = {
            **self._connection(),
            "subscribe": subscription.topic,
            "includeHeaders": "true",
            "startingOffsets": (
                start
                if isinstance(start, str)
                else json.dumps({subscription.topic: dict(start)})
            ),
        }
        if subscription.batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(subscription.batch_limit)
        return options

    def subscribe(
        self, spark: SparkSession, subscription: Subscription = Subscription()
    ) -> DataFrame:
        """Return a stream that reads each record of the topic once."""
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.source_options(subscription))
            .load()
        )

    def publish(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Publish records and wait for broker acknowledgement. A retried batch is sent again (at-least-once)."""
        records.write.format("kafka").options(
            **{"kafka.acks": "all", **self._connection()}
        ).save()


@dataclass(frozen=True)
class FolderBroker:
    """A directory-backed broker that reads a dump of consumed records or writes to an outbox."""

    path: str

    def subscribe(
        self, spark: SparkSession, subscription: Subscription = Subscription()
    ) -> DataFrame:
        """Stream the topic's records, including any duplicates in the dump."""
        reader = build_rate_limited_reader(spark, subscription.batch_limit).schema(
            TABLE_SCHEMAS["metric_messages"]
        )
        records = reader.parquet(self.path).filter(F.col("topic") == subscription.topic)
        if isinstance(subscription.start, Mapping):
            offset_map = F.create_map(
                *[
                    F.lit(n).cast("long")
                    for pair in subscription.start.items()
                    for n in pair
                ]
            )
            start_offset = F.try_element_at(
                offset_map.cast("map<bigint, bigint>"), "msg_partition"
            )
            records = records.filter(
                start_offset.isNull() | (F.col("msg_offset") >= start_offset)
            )
        elif subscription.start != "earliest":
            raise ValueError("a folder is read from 'earliest' or from given offsets")
        return records

    def publish(self, records: DataFrame, batch_id: int | None = None) -> int:
        """Write records as one atomic batch and return its ID. An already committed ID is a no-op."""
        outbox = BatchTable(records.sparkSession, self.path, KAFKA_SINK_SCHEMA)
        if batch_id is None:
            batch_id = max(outbox.batch_ids, default=-1) + 1
        outbox.append(batch_id, records)
        return batch_id

    def follow_published(
        self, spark: SparkSession, topic: str = DEFAULT_TOPIC
    ) -> DataFrame:
        """Stream each outbox record for ``topic`` once, with a null partition and offset."""
        records = (
            build_rate_limited_reader(spark)
            .schema(KAFKA_SINK_SCHEMA)
            .parquet(f"{self.path}/batch_id=*")
        )
        null_long = F.lit(None).cast("long")
        metadata = {
            "partition": null_long,
            "offset": null_long,
            "timestamp": F.col("_metadata.file_modification_time"),
        }
        return from_kafka(records.withColumns(metadata).filter(F.col("topic") == topic))

    def published(self, spark: SparkSession, first_batch_id: int = 0) -> DataFrame:
        """Read ``topic``, ``msg_key``, ``host`` and ``msg_value`` from the outbox as strings."""
        return (
            BatchTable(spark, self.path, KAFKA_SINK_SCHEMA)
            .read(first_batch_id)
            .select(
                "topic",
                F.col("key").cast("string").alias("msg_key"),
                _header_host(),
                F.col("value").cast("string").alias("msg_value"),
            )
        )


Broker = KafkaBroker | FolderBroker
