"""Deduplicate a stream of landed samples and separate out late-arriving rows."""

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import from_micros, duration_to_micros
from fleetgauge.operators.arrivals import (
    ARRIVAL_KEYS,
    arrival_anchors,
    find_late_candidate_slots,
    get_landed_samples,
    aggregate_landing_slots,
    slot_key,
)
from fleetgauge.operators.joins import broadcast_if_small, lookup
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.operators.trailing import TEN_MINUTES
from fleetgauge.schemas import METRIC_FIELDS_DDL, METRICS, TABLE_SCHEMAS
from fleetgauge.sources.commits import BatchTable, UpsertTable
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached


class SampleDeduplicator(StreamJob):
    """Append to ``samples``, deduplicating on host, timestamp and metrics however late a duplicate arrives.

    This guarantee requires unbounded state: one entry for every sample ever emitted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.samples = BatchTable(
            spark,
            f"{folder}/samples",
            f"host STRING, ts TIMESTAMP_NTZ, {METRIC_FIELDS_DDL}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream,
        # current_timestamp is the batch's recorded start time, so it distinguishes first occurrences from later ones.
        timestamped = filter_valid_times(stream).withColumn(
            "seen_at", F.current_timestamp()
        )
        return timestamped.groupBy("host", "ts", *METRICS).agg(
            F.expr("min(seen_at) = max(seen_at) AS is_new")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.samples.append(batch_id, batch.filter("is_new"))


class LateRowSplitter(StreamJob):
    """Split samples into ``on_time`` and ``late``. A sample is late if it predates its host's window on arrival.

    Batches must be in ``landed_at`` order, though rows that landed together may span batches. A batch with
    rows that landed before their host's last arrival fails the job, because they would be misclassified.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = TEN_MINUTES
    ):
        super().__init__(spark, folder)
        self._length = duration_to_micros(length)
        sample_schema = f"{TABLE_SCHEMAS['raw_metrics']}, ts TIMESTAMP_NTZ"
        self.on_time = BatchTable(spark, f"{folder}/on_time", sample_schema)
        self.late = BatchTable(
            spark,
            f"{folder}/late",
            f"{sample_schema}, anchor_ts TIMESTAMP_NTZ, behind_us BIGINT",
        )
        arrival_schema = (
            "host STRING, landed_us BIGINT, anchor_us BIGINT, newest_us BIGINT"
        )
        self._last_arrivals = UpsertTable(
            spark, f"{folder}/last_arrivals", arrival_schema, ["host"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_landed_samples(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            self._divide(batch, batch_id, lambda df: caches.enter_context(cached(df)))

    def _divide(
        self, batch: DataFrame, batch_id: int, cache: Callable[[DataFrame], DataFrame]
    ) -> None:
        slots = cache(aggregate_landing_slots(batch))
        previous_arrivals = self._last_arrivals.matching(
            slots, ["host"], before=batch_id
        )

        # Min/max timestamps rule out late rows in most slots, so only the remaining slots need sorting.
        candidate_slots = cache(
            find_late_candidate_slots(slots, previous_arrivals, self._length)
        )
        if candidate_slots.filter("out_of_order").count():
            raise ValueError(
                f"batch {batch_id} is out of order: it holds rows that landed before those of another"
            )

        keys = broadcast_if_small(candidate_slots.select("slot_key").dropna())
        join_cond = slot_key() == F.col("slot_key")
        candidates = cache(batch.join(keys, join_cond, "left_semi"))
        on_time = batch.join(keys, join_cond, "left_anti")
        # Materialise the cache; otherwise the anchors' two concurrent readers would each scan the batch.
        candidates.count()
        times = candidates.select(*ARRIVAL_KEYS, "us").unionByName(
            candidate_slots.select(*ARRIVAL_KEYS, "us")
        )
        arrivals = cache(arrival_anchors(times))
        late_arrivals = arrivals.filter(
            F.col("anchor_us") - F.col("oldest_us") >= self._length
        )
        with_lag = lookup(
            candidates, late_arrivals, ARRIVAL_KEYS, "left", counts=arrivals
        ).withColumns(
            {
                "anchor_ts": from_micros("anchor_us"),
                "behind_us": F.expr("coalesce(anchor_us - us, 0)"),
            }
        )
        is_late = F.col("behind_us") >= self._length
        self.late.append(batch_id, with_lag.filter(is_late))
        self.on_time.append(
            batch_id,
            on_time.unionByName(with_lag.filter(~is_late).select(*batch.columns)),
        )
        max_exprs = [
            F.max(name).alias(name) for name in ("landed_us", "anchor_us", "newest_us")
        ]
        self._last_arrivals.upsert(batch_id, arrivals.groupBy("host").agg(*max_exprs))
