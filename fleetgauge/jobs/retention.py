"""Retention job that limits the sample table's growth by downsampling old samples to hourly rollups."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, floor_to, from_micros, to_micros
from fleetgauge.operators.samples import with_date
from fleetgauge.schemas import (
    COUNTERS,
    GAUGES,
    METRIC_FIELDS_DDL,
    METRICS,
    TABLE_SCHEMAS,
)
from fleetgauge.sources.commits import BatchTable, empty_table
from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.sources.tables import rebalance_for_write

_DAYS = date.max.toordinal() + 1

# Rollups also store the count behind each mean and the timestamp of each counter reading, so that
# late-arriving rows can still be merged exactly into an hour that is already rolled up.
_SCHEMA = ", ".join(
    [
        f"host STRING, {METRIC_FIELDS_DDL}, ts TIMESTAMP_NTZ, row_count BIGINT",
        *[f"{name}_count BIGINT" for name in GAUGES],
        *[f"{name}_ts TIMESTAMP_NTZ" for name in COUNTERS],
    ]
)


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _aggregate_hourly(df: DataFrame) -> DataFrame:
    """Aggregate raw samples and existing rollups into one row per host and hour."""
    agg_exprs = ["sum(row_count) AS row_count"]
    for name in GAUGES:
        weight = f"coalesce({name}_count, if({name} IS NULL, 0, 1))"
        agg_exprs += [
            f"try_divide(sum({name} * {weight}), sum({weight})) AS {name}",
            f"sum({weight}) AS {name}_count",
        ]
    for name in COUNTERS:
        latest = f"max(if({name} IS NULL, NULL, struct(coalesce({name}_ts, ts) AS read_at, {name} AS value)))"
        agg_exprs += [f"{latest}.value AS {name}", f"{latest}.read_at AS {name}_ts"]
    hour = from_micros(floor_to(to_micros("ts"), HOUR)).alias("ts")
    return (
        df.groupBy("host", hour)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("grain", F.lit("hour"))
    )


class RetainedSamples:
    """A sample table that downsamples expired rows to hourly rollups.

    Loads are append-only and partitioned by date. Each run reads only the expired partitions and appends
    their rollups under a batch id that encodes the last load id and the cutoff date. The same commit
    logically deletes the raw rows, so a failure or rerun can neither lose nor double-count a row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loads_path = f"{folder}/samples"
        schema = f"{TABLE_SCHEMAS['raw_metrics']}, ts TIMESTAMP_NTZ, sample_date DATE"
        self.loads = BatchTable(
            spark, self._loads_path, schema, partition_by=["sample_date"]
        )
        self.hours = BatchTable(spark, f"{folder}/hours", _SCHEMA)

    def add(self, samples: DataFrame) -> None:
        """Append landed samples as a new load."""
        load_id = max(self.loads.batch_ids, default=-1) + 1
        self.loads.append(
            load_id, rebalance_for_write(with_date(samples), ["sample_date"])
        )

    def downsample(self, keep_days: int = 2) -> None:
        """Roll up samples dated more than ``keep_days`` days before the latest ``landed_at`` date."""
        (max_landed_at,) = self.loads.read().agg(F.max("landed_at")).first()
        if max_landed_at is None:
            return
        cutoff = max(max_landed_at.date() - timedelta(keep_days), self._progress()[1])
        expired = self._raw().filter(F.col("sample_date") < _date_literal(cutoff))
        rollups = _aggregate_hourly(
            expired.unionByName(
                empty_table(self.loads.spark, _SCHEMA), allowMissingColumns=True
            )
        )
        self.hours.append(
            max(self.loads.batch_ids) * _DAYS + cutoff.toordinal(), rollups
        )

    def read(self) -> DataFrame:
        """Return the recent samples (grain 'raw') and the hourly rollups (grain 'hour')."""
        combined = self._raw().unionByName(
            _aggregate_hourly(self.hours.read()), allowMissingColumns=True
        )
        return combined.select("grain", "host", "ts", "row_count", *METRICS)

    def untimed(self) -> DataFrame:
        """Return the rows without a valid timestamp, which are stored in the null date partition."""
        return self.loads.read().filter("sample_date IS NULL")

    def superseded(self) -> list[str]:
        """Return the paths of rolled-up partitions, which are safe to delete once their readers have finished."""
        last_load_id, cutoff = self._progress()
        loads = [
            AtomicFolder(self.loads.spark, f"{self._loads_path}/batch_id={n}")
            for n in range(last_load_id + 1)
        ]
        lower_bound = "sample_date=0"
        upper_bound = f"sample_date={cutoff}"
        return [
            f"{load.path}/{name}"
            for load in loads
            for name in load.names()
            if lower_bound <= name < upper_bound
        ]

    def _progress(self) -> tuple[int, date]:
        """Return the last load id and the cutoff date of the latest downsampling run."""
        last_load_id, cutoff_ordinal = divmod(
            max(self.hours.batch_ids, default=1 - _DAYS), _DAYS
        )
        return last_load_id, date.fromordinal(cutoff_ordinal)

    def _raw(self) -> DataFrame:
        last_load_id, cutoff = self._progress()
        is_active = (F.col("batch_id") > last_load_id) | (
            F.col("sample_date") >= _date_literal(cutoff)
        )
        samples = self.loads.read().filter(is_active & F.isnotnull("sample_date"))
        return samples.selectExpr("*", "'raw' AS grain", "1L AS row_count")
