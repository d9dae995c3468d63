"""The end-to-end pipeline: sampler, topic, catalog sample table and main summary job."""

from dataclasses import asdict, dataclass
from datetime import date, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.net_ratio import summarise_table
from fleetgauge.operators.trailing import TEN_MINUTES
from fleetgauge.schemas import DEFAULT_TOPIC, METRICS, STDOUT, SUMMARY_FIELDS_DDL
from fleetgauge.sources.broker import KafkaBroker, Subscription
from fleetgauge.sources.commits import BatchTable
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming.backfill import DailyInbox
from fleetgauge.streaming.ingest import TopicIngest
from fleetgauge.streaming.sampler import FanOut

SAMPLE_TABLE = "raw_metrics"
RESULT_TABLE = "net_ratio_10m"

_RUN_SCHEMA = f"load_date DATE, blocks_logged BIGINT, rows_loaded BIGINT, values_loaded BIGINT, {SUMMARY_FIELDS_DDL}"


@dataclass(frozen=True)
class SamplerSettings:
    """Sampler settings for every host. ``metric_groups`` is comma-separated and defaults to all groups."""

    metric_groups: str | None = None
    log_output: str = STDOUT
    kafka_enabled: bool = False
    kafka_topic: str = DEFAULT_TOPIC


class Deployment:
    """Log and publish readings, ingest the topic into catalog table ``table``, and append its summary to ``result``.

    Without ``kafka``, a directory replaces the broker and samples are processed exactly once across
    restarts. As with the main job, the summary write is not idempotent: a rerun appends it again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SamplerSettings = SamplerSettings(),
        table: str = SAMPLE_TABLE,
        result: str = RESULT_TABLE,
        kafka: KafkaBroker | None = None,
        length: timedelta = TEN_MINUTES,
    ):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._result = result
        self._kafka = kafka
        self._topic = settings.kafka_topic
        self._length = length
        self.sampler = FanOut(
            spark, f"{folder}/sampler", broker=kafka, defaults=asdict(settings)
        )
        self.ingest = TopicIngest(spark, f"{folder}/ingest", may_repeat=False).named(
            table
        )
        self._runs = BatchTable(spark, f"{folder}/runs", _RUN_SCHEMA)

    def run(self, readings: DataFrame) -> bool:
        """Run the pipeline on all new ``readings``, with previews. Return False if no samples have been ingested."""
        self.sampler.catch_up(readings)
        self.ingest.catch_up(self._records())
        return summarise_table(
            self._spark, self._table, self._result, self._length, previews=True
        )

    def replay(self, readings: DataFrame) -> DataFrame:
        """Call :meth:`run` for each date of historical readings, oldest first, resuming any interrupted replay.

        Returns each run's summary with cumulative counts of logged blocks, loaded rows and metric values.
        """
        inbox = DailyInbox(readings, f"{self._folder}/inbox", "ts")
        for day in chain(inbox.released()[-1:], inbox.release()):
            if day.toordinal() not in self._runs.batch_ids and self.run(inbox.stream()):
                self._runs.append(day.toordinal(), self._report(day))
        return self._runs.read().drop("batch_id")

    def _records(self) -> DataFrame:
        if self._kafka is not None:
            return self._kafka.subscribe(self._spark, Subscription(self._topic))
        return self.sampler.outbox.follow_published(self._spark, self._topic)

    def _report(self, day: date) -> DataFrame:
        row_count, value_count = (
            self._spark.table(self._table)
            .agg(F.count("*"), sum(map(F.count, METRICS)))
            .first()
        )
        counts = {
            "blocks_logged": self.sampler.blocks_logged(),
            "rows_loaded": row_count,
            "values_loaded": value_count,
        }
        latest = (
            read_table(self._spark, self._result)
            .orderBy(F.desc("window_end_ts"), F.desc("points_count"))
            .limit(1)
        )
        report = latest.withColumns(
            {name: F.lit(count).cast("long") for name, count in counts.items()}
        )
        return report.withColumn("load_date", F.lit(day.isoformat()).cast("date"))
