"""Reconcile the topic with the sample table to determine which messages were delivered on time."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    HOUR,
    floor_to,
    from_micros,
    duration_to_micros,
    to_micros,
)
from fleetgauge.operators.intervals import over_intervals
from fleetgauge.operators.measures import lowest, merge_aggregates, total
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.operators.shaping import filter_well_formed, decode
from fleetgauge.schemas import DEFAULT_TOPIC
from fleetgauge.sizing import small_tasks
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.streaming.archive import ZoneMappedTable
from fleetgauge.streaming.job import StreamJob
from fleetgauge.workspace import cached

_POSITION_KEYS = ("msg_partition", "msg_offset")
_RECORD_SCHEMA = "msg_partition BIGINT, msg_offset BIGINT, host STRING"
_SAMPLE_KEYS = ("host", "us")
_SEND_EVENT_KEYS = (*_POSITION_KEYS, *_SAMPLE_KEYS, "sent_us")

# Longer periods replicate fewer records; shorter ones spread a frequently redelivered sample over more tasks.
_TOLERANCES_PER_PERIOD = 6


def build_delivery_events(
    messages: DataFrame, samples: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Union the broker's send events, which have a partition and offset, with the samples' landing events."""
    sent = filter_valid_times(
        filter_well_formed(
            decode(messages.filter(F.col("topic") == topic), "msg_value")
        )
    )
    send_events = sent.select(
        *_POSITION_KEYS, *_SAMPLE_KEYS, to_micros("broker_ts").alias("seen_us")
    )
    landing_events = filter_valid_times(samples).select(
        *_SAMPLE_KEYS, to_micros("landed_at").alias("seen_us")
    )
    return send_events.unionByName(landing_events, allowMissingColumns=True)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event: a send with ``sent_us``, or a landing with ``landed_us`` and ``copies``."""
    deduplicated = events.groupBy(*_POSITION_KEYS, *_SAMPLE_KEYS, "seen_us").agg(
        F.sum("copies").alias("copies")
    )
    return deduplicated.selectExpr(
        *_POSITION_KEYS,
        *_SAMPLE_KEYS,
        "if(msg_offset IS NULL, NULL, seen_us) AS sent_us",
        "if(msg_offset IS NULL, seen_us, NULL) AS landed_us",
        "if(landed_us IS NULL, NULL, copies) AS copies",
    )


def _match_by_period(events: DataFrame, tolerance_us: int) -> DataFrame:
    """Split each send's tolerance interval into fixed periods, with ``match_count`` and ``first_us`` per period.

    These aggregates are exact if all of a sample's landings in a period are within tolerance of all its sends.
    Otherwise the sends are flagged ``in_doubt`` for that period, and its landings are returned as well.
    """
    period_us = _TOLERANCES_PER_PERIOD * tolerance_us
    sent = F.col("sent_us")
    landed = F.col("landed_us")
    period = F.col("period")
    start = F.coalesce(landed, sent - tolerance_us)
    end = F.coalesce(landed, sent + tolerance_us)
    period_starts = F.explode_outer(
        F.sequence(floor_to(start, period_us), end, F.lit(period_us).cast("long"))
    )
    window = Window.partitionBy(*_SAMPLE_KEYS, "period")
    too_early = F.max(sent).over(window) - F.min(landed).over(window) > tolerance_us
    too_late = F.max(landed).over(window) - F.min(sent).over(window) > tolerance_us
    match_cols = {
        "from_us": F.greatest(start, period),
        "to_us": F.least(end + 1, period + period_us),
        "match_count": F.sum("copies").over(window),
        "first_us": F.min(landed).over(window),
        "in_doubt": (too_early | too_late).eqNullSafe(True),
    }
    return (
        events.withColumn("period", period_starts)
        .withColumns(match_cols)
        .filter("msg_offset IS NOT NULL OR in_doubt")
    )


class DeliveryReconciler(StreamJob):
    """Maintain the ``matches`` and ``undelivered`` tables from a :func:`build_delivery_events` stream.

    A landed row matches a record with the same host and sample time if it landed within ``tolerance``
    of the record's broker timestamp. A stream-stream outer join would need a watermark and would pair
    every retry with every duplicate. Here either side can arrive arbitrarily late and update the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._tolerance = duration_to_micros(tolerance)
        event_schema = (
            f"{_RECORD_SCHEMA}, us BIGINT, seen_us BIGINT, copies BIGINT, hour BIGINT"
        )
        self._sightings = ZoneMappedTable(
            spark, f"{folder}/sightings", event_schema, "hour", span="us"
        )
        match_schema = f"{_RECORD_SCHEMA}, ts TIMESTAMP_NTZ, match_count BIGINT, first_landed_at TIMESTAMP_NTZ"
        self.matches = UpsertTable(
            spark, f"{folder}/matches", match_schema, _POSITION_KEYS
        )
        self.undelivered = UpsertTable(
            spark,
            f"{folder}/undelivered",
            f"{_RECORD_SCHEMA}, ts TIMESTAMP_NTZ",
            _POSITION_KEYS,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # The source controls the batch's task size, so deduplicate only after the batch has been written.
        new_events = batch.withColumns(
            {"copies": F.lit(1).cast("long"), "hour": floor_to("us", HOUR)}
        )
        events = self._sightings.add_and_gather(batch_id, new_events, _SAMPLE_KEYS)
        measures = {"match_count": total("copies"), "first_us": lowest("landed_us")}
        with small_tasks(events), ExitStack() as caches:

            def cache(df: DataFrame) -> DataFrame:
                return caches.enter_context(cached(df))

            segments = cache(
                _match_by_period(_deduplicate_events(events), self._tolerance)
            )
            # Materialise the cache so that concurrent readers do not each recompute it.
            segments.count()
            landings = segments.filter("in_doubt AND msg_offset IS NULL")
            sends = segments.filter("in_doubt AND msg_offset IS NOT NULL").select(
                *_SEND_EVENT_KEYS, "from_us", "to_us"
            )
            resolved = over_intervals(
                landings, sends, _SAMPLE_KEYS, measures, "landed_us", cache
            )
            results = cache(
                resolved.unionByName(
                    segments.filter("NOT in_doubt").select(*resolved.columns)
                )
                .groupBy(*_SEND_EVENT_KEYS)
                .agg(*merge_aggregates(measures))
                .withColumns(
                    {
                        "ts": from_micros("us"),
                        "first_landed_at": from_micros("first_us"),
                    }
                )
                .fillna(0, "match_count")
            )
            self.matches.upsert(batch_id, results)
            self.undelivered.upsert(batch_id, results, remove=F.col("match_count") > 0)
