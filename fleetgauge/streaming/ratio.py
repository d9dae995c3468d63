"""Streaming traffic ratios, per host and per site."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics.ratio import summarise
from fleetgauge.functions.times import ceil_to, from_micros, duration_to_micros
from fleetgauge.functions.units import ratio_in_out
from fleetgauge.operators.joins import null_safe_join, lookup, stream_lookup
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.operators.trailing import TEN_MINUTES, window_lower_bound
from fleetgauge.schemas import COUNTERS, NET_IN, NET_OUT, SUMMARY_FIELDS_DDL
from fleetgauge.sources.commits import BatchTable, UpsertTable
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached


class HostRatios(StreamJob):
    """Append a trailing-window summary to ``summaries`` for each host in a micro-batch.

    Each window is anchored at its host's latest sample, which a watermark cannot express, and a busy
    host's window is too large for a single state store value. Instead, each batch appends only its own
    in-window samples, and each host tracks the batch IDs its window spans. Other batches are never
    reread. Samples are aggregated map-side rather than shuffled by host. Idle hosts retain their window.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = TEN_MINUTES
    ):
        super().__init__(spark, folder)
        self._length = length
        sample_schema = (
            f"host STRING, ts TIMESTAMP_NTZ, {NET_IN} DOUBLE, {NET_OUT} DOUBLE"
        )
        summary_schema = f"host STRING, {SUMMARY_FIELDS_DDL}"
        self.samples = BatchTable(spark, f"{folder}/samples", sample_schema)
        self.summaries = BatchTable(spark, f"{folder}/summaries", summary_schema)
        self._latest = UpsertTable(
            spark,
            f"{folder}/latest",
            f"{summary_schema}, batches ARRAY<BIGINT>",
            ["host"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_times(stream).select("host", "ts", *COUNTERS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_hosts = batch.groupBy("host").agg(F.max("ts").alias("anchor_ts"))
        host_state = null_safe_join(
            batch_hosts, self._latest.read(before=batch_id), ["host"], "left"
        )
        with cached(batch), cached(
            host_state.withColumn("anchor_ts", F.greatest("anchor_ts", "window_end_ts"))
        ) as hosts:
            self.samples.append(batch_id, self._inside(batch, hosts))
            hosts_with_overlap = hosts.filter(
                F.col("window_end_ts")
                > window_lower_bound(F.col("anchor_ts"), self._length)
            )
            window_samples = self._inside(
                self.samples.read_batches(
                    {batch_id, *self._spanned(hosts_with_overlap)}
                ),
                hosts,
            )
            with cached(
                summarise(
                    window_samples, ["host"], F.collect_set("batch_id").alias("batches")
                )
            ) as summaries:
                self.summaries.append(batch_id, summaries)
                self._latest.upsert(batch_id, summaries)

    def current(self) -> DataFrame:
        """Return the latest summary for each host."""
        return self._latest.read().drop("batches")

    def held(self) -> DataFrame:
        """Return the samples in each host's current window."""
        hosts = self._latest.read().withColumn("anchor_ts", F.col("window_end_ts"))
        return self._inside(self.samples.read_batches(self._spanned(hosts)), hosts)

    def _inside(self, samples: DataFrame, hosts: DataFrame) -> DataFrame:
        anchored_samples = lookup(samples, hosts.select("host", "anchor_ts"), ["host"])
        return anchored_samples.filter(
            F.col("ts") > window_lower_bound(F.col("anchor_ts"), self._length)
        )

    @staticmethod
    def _spanned(hosts: DataFrame) -> list[int]:
        return [
            batch_id
            for (batch_id,) in hosts.select(F.explode("batches")).distinct().collect()
        ]


class SiteRatios(StreamJob):
    """Upsert each site's mean ratio into ``windows``, over sliding windows that advance by ``step``.

    Unlike Spark's ``window``, these are start-exclusive and end-inclusive. Late rows update existing windows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        samplers: DataFrame,
        length: timedelta = TEN_MINUTES,
        step: timedelta = timedelta(minutes=1),
    ):
        super().__init__(spark, folder)
        if step > length:
            raise ValueError(
                "windows that advance by more than their length would miss samples"
            )
        self._sites = samplers.select("host", "site")
        self._length = duration_to_micros(length)
        self._step = duration_to_micros(step)
        schema = "site STRING, window_end TIMESTAMP_NTZ, points_count BIGINT, avg_ratio_in_out DOUBLE"
        self.windows = UpsertTable(
            spark, f"{folder}/windows", schema, ["site", "window_end"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ratios = filter_valid_times(stream).select(
            "host", "us", ratio_in_out().alias("ratio")
        )
        window_ends = F.sequence(
            ceil_to("us", self._step),
            F.col("us") + (self._length - 1),
            F.lit(self._step),
        )
        return (
            stream_lookup(ratios, self._sites, ["host"])
            .withColumn("end_us", F.explode(window_ends))
            .groupBy("site", "end_us")
            .agg(
                F.count("*").alias("points_count"),
                F.avg("ratio").alias("avg_ratio_in_out"),
            )
            .withColumn("window_end", from_micros("end_us"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, batch)
