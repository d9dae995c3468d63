"""Fleet-wide sampler jobs that convert readings to samples, log them and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.columns import named
from fleetgauge.functions.logblocks import parse_block_fields
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.samples import with_time
from fleetgauge.operators.shaping import (
    to_wire_format,
    resolve_metrics,
    decode,
    mask_groups,
    shape,
)
from fleetgauge.schemas import DEFAULT_TOPIC, METRICS, STDOUT
from fleetgauge.sources.broker import Broker, FolderBroker, to_kafka_records
from fleetgauge.sources.commits import BatchFolders, BatchTable
from fleetgauge.sources.labelled import write_labelled
from fleetgauge.sources.textlog import BLOCK_PREFIX, read_log, to_blocks
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached

_SETTING_TYPES = {
    "metric_groups": "string",
    "log_output": "string",
    "kafka_enabled": "boolean",
    "kafka_topic": "string",
}


class ShapeSamples(StreamJob):
    """Append each reading to ``samples``, selecting the comma-separated ``metric_groups`` (default: all)."""

    def __init__(
        self, spark: SparkSession, folder: str, metric_groups: str | None = None
    ):
        super().__init__(spark, folder)
        self._groups = metric_groups
        fields = [
            "host STRING",
            "ts_text STRING",
            *[f"{name} DOUBLE" for name in resolve_metrics(metric_groups)],
        ]
        self.samples = BatchTable(spark, f"{folder}/samples", ", ".join(fields))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_wire_format(shape(stream, self._groups))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.samples.append(batch_id, batch)


class FanOut(StreamJob):
    """Convert each reading using its host's settings, log it, and publish it if the host has Kafka enabled.

    Every log, including 'stdout', is a subfolder of ``logs``. Without a ``broker``, messages go to
    the ``outbox`` folder. Delivery is exactly-once for file sinks and at-least-once for Kafka.
    ``defaults`` maps ``samplers`` column names to fallback values for null settings;
    without ``samplers``, the defaults apply to every host.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        samplers: DataFrame | None = None,
        broker: Broker | None = None,
        defaults: dict | None = None,
    ):
        super().__init__(spark, folder)
        self._defaults = {
            name: F.coalesce(name, F.lit(value))
            for name, value in (defaults or {}).items()
        }
        self._logs = BatchFolders(spark, f"{folder}/logs")
        self.outbox = FolderBroker(f"{folder}/outbox")
        self._broker = broker or self.outbox
        self._samplers = samplers

    def prepare(self, stream: DataFrame) -> DataFrame:
        return shape(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # The destination is free text, so derive a sanitised subfolder name from it and never use it as a path.
        sanitised_name = "right(regexp_replace(destination, '[^A-Za-z0-9.]', '_'), 64)"
        subfolder = F.expr(f"concat({sanitised_name}, '-', crc32(destination))")
        with_settings = self._with_own_settings(batch).withColumns(self._defaults)
        with cached(mask_groups(with_settings)) as samples:
            routed = samples.withColumn(
                "destination", F.coalesce("log_output", F.lit(STDOUT))
            )
            blocks = to_blocks(
                routed.withColumn("log", subfolder), "log", "destination", "host"
            )
            self._logs.write_once(
                batch_id,
                lambda path: write_labelled(blocks, path, ["log"], BLOCK_PREFIX),
            )
            topic = F.coalesce("kafka_topic", F.lit(DEFAULT_TOPIC))
            self._broker.publish(
                to_kafka_records(samples.filter("kafka_enabled"), topic), batch_id
            )

    def blocks_logged(self) -> int:
        """Return the number of log blocks by counting their header lines."""
        lines = self.spark.read.text(f"{self.folder}/logs", recursiveFileLookup=True)
        return lines.filter(F.col("value").startswith("[")).count()

    def deliveries(self) -> DataFrame:
        """Read and parse the samples written to the logs and the outbox."""
        blocks = read_log(
            self.spark, f"{self.folder}/logs", "destination STRING, host STRING"
        )
        logged = blocks.select(
            F.lit("log").alias("sink"),
            "destination",
            "host",
            *named(parse_block_fields("log_block")),
        )
        published = with_time(decode(self.outbox.published(self.spark), "msg_value"))
        return logged.unionByName(
            published.selectExpr(
                "'topic' AS sink", "topic AS destination", "host", "ts", *METRICS
            )
        )

    def _with_own_settings(self, samples: DataFrame) -> DataFrame:
        if self._samplers is None:
            return samples.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in _SETTING_TYPES.items()
                }
            )
        return lookup(
            samples, self._samplers.select("host", *_SETTING_TYPES), ["host"], "left"
        )
