"""Daily traffic totals per host, aggregated from a stream of readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, micros_to_date, floor_to, to_micros
from fleetgauge.operators.counters import counter_increases
from fleetgauge.operators.ordered import with_previous
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.streaming.archive import ZoneMappedTable
from fleetgauge.streaming.job import StreamJob

_COUNTERS = ("bytes_recv", "bytes_sent")
_HOST_DAY_KEYS = ["host", "sample_date"]
_TOTALS_SCHEMA = "recv_bytes BIGINT, sent_bytes BIGINT, reboot_count BIGINT"


def _points(readings: DataFrame) -> DataFrame:
    return readings.groupBy("host", "hour", "us").agg(
        *[F.max(name).alias(name) for name in _COUNTERS]
    )


def _step() -> dict[str, Column]:
    """Return each total's delta since the previous point, or zero if there is no previous point."""
    deltas = counter_increases({"recv_bytes": "bytes_recv", "sent_bytes": "bytes_sent"})
    deltas["reboot_count"] = deltas.pop("rebooted").cast("long")
    return {name: F.coalesce(delta, F.lit(0)) for name, delta in deltas.items()}


def _add_boundary_deltas(
    periods: DataFrame, partition_keys: list[str], order_col: str
) -> DataFrame:
    """Add the delta between the previous period's last point and each period's first point to its totals."""
    window = Window.partitionBy(*partition_keys).orderBy(order_col)
    lagged = periods.withColumns(
        {f"prev_{name}": F.lag(f"last_{name}").over(window) for name in _COUNTERS}
    )
    return lagged.withColumns(
        {name: F.col(name) + delta for name, delta in _step().items()}
    )


class DailyTraffic(StreamJob):
    """Upsert each host's daily byte totals and reboot count into ``days``.

    A late reading can reveal a reboot between two stored readings, so totals cannot simply be incremented.
    Each batch recomputes the affected hours from their points, then rolls the hours up into the affected
    dates. For other dates it reads only one row per host, to compute the deltas across date boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counter_fields = "bytes_recv BIGINT, bytes_sent BIGINT"
        self._points = ZoneMappedTable(
            spark,
            f"{folder}/points",
            f"host STRING, hour BIGINT, us BIGINT, {counter_fields}",
            "hour",
        )
        day_schema = f"host STRING, sample_date DATE, {_TOTALS_SCHEMA}"
        period_schema = f"{day_schema}, {counter_fields}, last_bytes_recv BIGINT, last_bytes_sent BIGINT"
        hour_schema = f"{period_schema}, hour BIGINT"
        self._hours = UpsertTable(
            spark,
            f"{folder}/hours",
            hour_schema,
            [*_HOST_DAY_KEYS, "hour"],
            sort_by="sample_date",
        )
        self._within_days = UpsertTable(
            spark,
            f"{folder}/within_days",
            f"{period_schema}, revised_in BIGINT",
            _HOST_DAY_KEYS,
        )
        self.days = UpsertTable(spark, f"{folder}/days", day_schema, _HOST_DAY_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.dropna(subset=_COUNTERS).select(
            "host", to_micros("ts").alias("us"), *_COUNTERS
        )
        return readings.withColumn("hour", floor_to("us", HOUR))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        points = self._points.add_and_gather(batch_id, _points(batch), ["host", "hour"])
        self._hours.upsert(
            batch_id,
            self._total_hours(points).withColumn("sample_date", micros_to_date("hour")),
        )
        dated_batch = batch.withColumn("sample_date", micros_to_date("hour"))
        ((affected_dates,),) = dated_batch.select(
            F.collect_set("sample_date")
        ).collect()
        hourly_totals = self._hours.matching(
            dated_batch, _HOST_DAY_KEYS, where=F.col("sample_date").isin(affected_dates)
        )
        self._within_days.upsert(
            batch_id,
            self._total_days(hourly_totals).withColumn(
                "revised_in", F.expr(f"{batch_id}L")
            ),
        )
        self.days.upsert(
            batch_id,
            self._revised_days(self._within_days.matching(batch, ["host"]), batch_id),
        )

    @staticmethod
    def _total_hours(points: DataFrame) -> DataFrame:
        """Aggregate points into hourly totals, with each hour's first and last counter values."""
        return (
            with_previous(_points(points), ["host", "hour"], _COUNTERS)
            .groupBy("host", "hour")
            .agg(
                *[F.sum(delta).alias(name) for name, delta in _step().items()],
                *[F.min_by(name, "us").alias(name) for name in _COUNTERS],
                *[F.max_by(name, "us").alias(f"last_{name}") for name in _COUNTERS],
            )
        )

    @staticmethod
    def _total_days(hourly_totals: DataFrame) -> DataFrame:
        """Roll hourly totals up into daily totals, with each date's first and last counter values."""
        return (
            _add_boundary_deltas(hourly_totals, _HOST_DAY_KEYS, "hour")
            .groupBy(*_HOST_DAY_KEYS)
            .agg(
                *[F.sum(name).alias(name) for name in _step()],
                *[F.min_by(name, "hour").alias(name) for name in _COUNTERS],
                *[
                    F.max_by(f"last_{name}", "hour").alias(f"last_{name}")
                    for name in _COUNTERS
                ],
            )
        )

    @staticmethod
    def _revised_days(daily_totals: DataFrame, batch_id: int) -> DataFrame:
        """Return totals, including boundary deltas, for each day updated in this batch and the next recorded day."""
        prev_revised_in = F.lag("revised_in").over(
            Window.partitionBy("host").orderBy("sample_date")
        )
        full_totals = _add_boundary_deltas(
            daily_totals, ["host"], "sample_date"
        ).withColumn("revised_before", prev_revised_in)
        return full_totals.filter(
            F.greatest("revised_in", "revised_before") == batch_id
        )
