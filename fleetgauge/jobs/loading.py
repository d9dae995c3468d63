"""Incremental loads of the date-partitioned sample table and the hourly traffic ratios."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics.ratio import mean_ratio
from fleetgauge.functions.times import HOUR, floor_to, from_micros
from fleetgauge.functions.units import ratio_in_out
from fleetgauge.operators.measures import (
    build_aggregates,
    merge_aggregates,
    tally,
    total,
)
from fleetgauge.operators.samples import filter_valid_times, with_date
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.sources.tables import append_table, read_table
from fleetgauge.workspace import materialise, new_scratch_path


def iter_daily_loads(samples: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``landed_at`` date with its samples, oldest first. The source is read only once."""
    spark = samples.sparkSession
    folder = new_scratch_path(samples.sparkSession, "loads")
    samples.withColumn("_load", F.col("landed_at").cast("date")).write.partitionBy(
        "_load"
    ).parquet(folder)
    for name in sorted(
        name
        for name in AtomicFolder(spark, folder).names()
        if name.startswith("_load=")
    ):
        yield date.fromisoformat(name.removeprefix("_load=")), read_table(
            spark, f"{folder}/{name}", samples.schema
        )


def append_load(samples: DataFrame, table: str) -> DataFrame:
    """Append samples to a table partitioned by ``sample_date``, and return the table.

    The parsed ``ts`` is stored with the raw string, so downstream jobs can skip parsing and prune old partitions.
    Late-arriving rows go to their event date's partition, and rows with an invalid timestamp to the null partition.
    """
    return append_table(with_date(samples), table, partition_by=["sample_date"])


def describe_dates(samples: DataFrame) -> DataFrame:
    """Return row, host and load counts and the time range for each partition written by :func:`append_load`."""
    partial_aggs = samples.groupBy(
        "sample_date", "host", F.col("landed_at").cast("date").alias("load")
    ).agg(
        F.count("*").alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return partial_aggs.groupBy("sample_date").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct(F.struct("host")).alias("host_count"),
        F.count_distinct("load").alias("load_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


class HourlyRatios:
    """Hourly traffic ratios per host, updated incrementally when a load contains late-arriving rows.

    The load date serves as the table version, so a load is applied and recorded in one atomic commit.
    """

    _KEYS = ("host", "sample_date", "hour_start")
    _SCHEMA = (
        "host STRING, sample_date DATE, hour_start TIMESTAMP_NTZ, points_count BIGINT, ratio_count BIGINT, "
        "ratio_sum DOUBLE, last_load DATE"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, self._SCHEMA, self._KEYS, sort_by="sample_date"
        )

    def last_finished_load(self) -> date | None:
        """Return the latest committed load date, if any. Loads run in date order, so earlier ones are complete."""
        return (
            date.fromordinal(self._table.versions[-1]) if self._table.versions else None
        )

    def apply(self, load_date: date, samples: DataFrame) -> None:
        """Merge one load into the affected hours. Reapplying a load is a no-op; a backdated load is rejected."""
        self._merge_loads(samples.withColumn("last_load", F.lit(load_date)))

    def catch_up(self, samples: DataFrame, complete_through: date) -> None:
        """Apply one load per ``landed_at`` date, from the first pending date through ``complete_through``.

        Each load is applied only once, so later dates, which may still receive rows, are deferred to a later call.
        """
        dated = samples.withColumn("last_load", F.col("landed_at").cast("date"))
        watermark = self.last_finished_load()
        loads = dated.filter(F.col("last_load") <= complete_through)
        self._merge_loads(
            loads if watermark is None else loads.filter(F.col("last_load") > watermark)
        )

    def _merge_loads(self, samples: DataFrame) -> None:
        """Aggregate the samples once by load and hour, then upsert each load in date order."""
        ratio = ratio_in_out()
        load_col = F.col("last_load")
        measures = {
            "points_count": tally(),
            "ratio_count": tally(ratio),
            "ratio_sum": total(ratio),
        }
        hour_start = from_micros(floor_to("us", HOUR)).alias("hour_start")
        dated = with_date(filter_valid_times(samples))
        hourly = materialise(
            dated.groupBy("host", "sample_date", hour_start, load_col).agg(
                *build_aggregates(measures)
            )
        )
        for load_date, sample_dates in sorted(
            hourly.groupBy(load_col).agg(F.collect_set("sample_date")).collect()
        ):
            incoming = hourly.filter(load_col == load_date)
            existing = self._table.matching(
                incoming, self._KEYS, where=F.col("sample_date").isin(sample_dates)
            )
            combined = incoming.unionByName(existing)
            merged = combined.groupBy(*self._KEYS).agg(
                *merge_aggregates(measures), F.max(load_col).alias("last_load")
            )
            self._table.upsert(load_date.toordinal(), merged)

    def read(self) -> DataFrame:
        """Return the current hourly ratios."""
        return self._table.read().select(
            "host",
            "hour_start",
            "points_count",
            "ratio_count",
            mean_ratio(),
            "last_load",
        )
