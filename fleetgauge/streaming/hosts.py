"""Streaming jobs that track each host's latest metrics, uptime and resource pressure."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    floor_to,
    from_micros,
    duration_to_micros,
    to_micros,
)
from fleetgauge.functions.units import percent_of
from fleetgauge.operators.measures import (
    build_aggregates,
    highest,
    lowest,
    merge_aggregates,
    tally,
    total,
)
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.schemas import CPU, METRIC_FIELDS_DDL, METRICS
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached


class LatestValues(StreamJob):
    """Upsert each host's latest non-null value of every metric into ``hosts``.

    Metrics are tracked independently, so a sample missing a metric group does not overwrite earlier values.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"host STRING, last_ts TIMESTAMP_NTZ, row_count BIGINT, {METRIC_FIELDS_DDL}"
        )
        self.hosts = UpsertTable(spark, f"{folder}/hosts", schema, ["host"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = [
            F.expr(f"max(if({m} IS NULL, NULL, struct(ts, {m}))).{m} AS {m}")
            for m in METRICS
        ]
        return (
            filter_valid_times(stream)
            .groupBy("host")
            .agg(F.max("ts").alias("last_ts"), F.count("*").alias("row_count"), *latest)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.hosts.upsert(batch_id, batch)


class SamplerSessions(StreamJob):
    """Maintain a table of per-host sessions, in which consecutive samples are at most ``max_gap`` apart.

    Spark's session windows need a watermark and process each host in a single task. Instead, each batch
    is pre-aggregated into one partial session per host and ``max_gap`` bucket, and these are merged with
    the stored sessions, so a late row can still extend a session or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, folder)
        self._pause = duration_to_micros(max_gap)
        schema = "host STRING, first_us BIGINT, last_us BIGINT, row_count BIGINT, cpu_sum DOUBLE, cpu_count BIGINT"
        self._sessions = UpsertTable(spark, f"{folder}/sessions", schema, ["host"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_times(stream).select("host", "us", CPU)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        measures = {
            "first_us": lowest("us"),
            "last_us": highest("us"),
            "row_count": tally(),
            "cpu_sum": total(CPU),
            "cpu_count": tally(CPU),
        }
        by_start = Window.partitionBy("host").orderBy("first_us", "last_us")
        previous_end = F.max("last_us").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        with cached(
            batch.groupBy("host", floor_to("us", self._pause)).agg(
                *build_aggregates(measures)
            )
        ) as partials:
            sessions = (
                partials.select("host", *measures)
                .unionByName(
                    self._sessions.matching(partials, ["host"], before=batch_id)
                )
                .withColumn(
                    "after_pause", F.col("first_us") - previous_end > self._pause
                )
                .withColumn("session_no", F.count_if("after_pause").over(by_start))
                .groupBy("host", "session_no")
                .agg(*merge_aggregates(measures))
            )
            self._sessions.upsert(batch_id, sessions)

    def current(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._sessions.read().select(
            "host",
            from_micros("first_us").alias("first_ts"),
            from_micros("last_us").alias("last_ts"),
            "row_count",
            F.try_divide("cpu_sum", "cpu_count").alias("avg_cpu"),
        )


class PressureAlerts(StreamJob):
    """Maintain ``alerts``, the time slots in which all of a host's readings of a resource exceed the threshold.

    A late reading at or below ``threshold_percent`` retracts its slot's alert.
    """

    output_mode = "update"
    _KEYS = ("host", "resource", "slot_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_percent: float = 90.0,
        slot: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, folder)
        self._limit = threshold_percent
        self._slot = duration_to_micros(slot)
        schema = (
            "host STRING, resource STRING, slot_start TIMESTAMP_NTZ, value_count BIGINT, "
            "min_percent DOUBLE, max_percent DOUBLE"
        )
        self.alerts = UpsertTable(spark, f"{folder}/alerts", schema, self._KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select(
                "host",
                from_micros(floor_to(to_micros("ts"), self._slot)).alias("slot_start"),
                F.col("cpu_percent").alias("cpu"),
                percent_of("ram_used_bytes", "ram_total_bytes").alias("ram"),
                percent_of("disk_used_bytes", "disk_total_bytes").alias("disk"),
            )
            .unpivot(
                ["host", "slot_start"], ["cpu", "ram", "disk"], "resource", "percent"
            )
            .filter("percent IS NOT NULL")
            .groupBy(*self._KEYS)
            .agg(
                F.count("*").alias("value_count"),
                F.min("percent").alias("min_percent"),
                F.max("percent").alias("max_percent"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.filter(F.col("max_percent") > self._limit)
        self.alerts.upsert(
            batch_id, candidates, remove=F.col("min_percent") <= self._limit
        )
