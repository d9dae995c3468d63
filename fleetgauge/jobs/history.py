"""Jobs that build and backfill a sample history with one row per host and timestamp.

Each job commits a new table version, so the previous version stays readable if the job is interrupted.
"""

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import broadcast_if_small, null_safe_join
from fleetgauge.operators.samples import filter_valid_times, with_time
from fleetgauge.operators.shaping import filter_well_formed, decode
from fleetgauge.schemas import DEFAULT_TOPIC, METRIC_FIELDS_DDL, METRICS, TABLE_SCHEMAS
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.sources.warehouse import parse_samples
from fleetgauge.workspace import materialise

_KEYS = ("host", "ts")
_SAMPLE_SCHEMA = f"host STRING, ts TIMESTAMP_NTZ, {METRIC_FIELDS_DDL}"


def _max_metric_columns() -> list[Column]:
    return [F.max(name).alias(name) for name in METRICS]


def deduplicate(samples: DataFrame, folder: str) -> DataFrame:
    """Write the latest record by ``landed_at`` for each host and timestamp, and return the table.

    Ties are broken by metric values. The output goes to ``<folder>/samples``;
    rows without a valid timestamp go to ``<folder>/untimed``.
    """
    spark = samples.sparkSession
    invalid_ts_table = UpsertTable(
        spark, f"{folder}/untimed", TABLE_SCHEMAS["raw_metrics"], ["host"]
    )
    invalid_ts_table.replace(
        invalid_ts_table.next_version, with_time(samples).filter("ts IS NULL")
    )

    latest = (
        filter_valid_times(samples)
        .groupBy(*_KEYS)
        .agg(
            F.max(F.struct("landed_at", *METRICS)).alias("winner"),
            F.count("*").alias("copy_count"),
        )
    )
    table = UpsertTable(
        spark,
        f"{folder}/samples",
        f"{_SAMPLE_SCHEMA}, landed_at TIMESTAMP_NTZ, copy_count BIGINT",
        _KEYS,
    )
    table.replace(table.next_version, latest.select(*_KEYS, "winner.*", "copy_count"))
    return table.read()


class SampleHistory:
    """A sample history table that can be backfilled from a topic replay after an outage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, f"{_SAMPLE_SCHEMA}, outcome STRING, merge_no BIGINT", _KEYS
        )

    def rebuild(self, samples: DataFrame) -> None:
        """Overwrite the history from landed samples, taking the maximum of each metric across duplicates."""
        history = (
            filter_valid_times(samples).groupBy(*_KEYS).agg(*_max_metric_columns())
        )
        snapshot = history.selectExpr(
            "*", "CAST(NULL AS STRING) AS outcome", "CAST(NULL AS BIGINT) AS merge_no"
        )
        self._table.replace(self._table.next_version, snapshot)

    def merge(self, messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """Upsert the latest message for each key, keeping the stored value where a metric is null.

        Only changed rows are written. Returns the history, with this merge's ``outcome`` for each row.
        """
        latest_message = F.max(
            F.struct("broker_ts", "msg_partition", "msg_offset", *METRICS)
        ).alias("sent")
        replay = filter_valid_times(
            filter_well_formed(
                decode(messages.filter(F.col("topic") == topic), "msg_value")
            )
        )
        latest = materialise(replay.groupBy(*_KEYS).agg(latest_message))
        existing = null_safe_join(
            self._table.read(),
            broadcast_if_small(latest.select(*_KEYS)),
            _KEYS,
            "left_semi",
        )

        merge_no = self._table.next_version
        changes = (
            null_safe_join(
                latest,
                existing.select(*_KEYS, F.struct(*METRICS).alias("stored")),
                _KEYS,
                "left",
            )
            .selectExpr(
                *_KEYS,
                "stored",
                *[
                    f"coalesce(sent.{name}, stored.{name}) AS {name}"
                    for name in METRICS
                ],
            )
            .filter(~F.struct(*METRICS).eqNullSafe(F.col("stored")))
            .selectExpr(
                "*",
                "if(stored IS NULL, 'inserted', 'updated') AS outcome",
                f"{merge_no}L AS merge_no",
            )
        )
        self._table.upsert(merge_no, changes)
        outcome = f"if(merge_no = {merge_no}, outcome, 'unchanged') AS outcome"
        return self._table.read().selectExpr(*_KEYS, *METRICS, outcome)


def _decode_messages(records: DataFrame, message_col: str) -> DataFrame:
    """Decode messages, keeping malformed ones with a null timestamp so they are counted as ignored."""
    return decode(records, message_col).withColumn(
        "ts_text", F.expr("if(reason IS NULL, ts_text, NULL)")
    )


def build_prioritised_sources(
    landed_samples: DataFrame,
    messages: DataFrame,
    staged_lines: DataFrame,
    warehouse_lines: DataFrame,
) -> dict[str, DataFrame]:
    """Return the four sample sources for :func:`consolidate`, highest priority first."""
    return {
        "table": landed_samples,
        "topic": _decode_messages(
            messages.filter(F.col("topic") == DEFAULT_TOPIC), "msg_value"
        ),
        "staging": _decode_messages(staged_lines, "line"),
        "warehouse": parse_samples(warehouse_lines),
    }


def consolidate(sources: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Merge the sources into one history, taking all metrics of a sample from the first source that has it.

    Prints the accepted and ignored record counts per source, and returns the table.
    """
    ranked_sources = [
        with_time(samples).select(*_KEYS, *METRICS, F.lit(rank).alias("rank"))
        for rank, samples in enumerate(sources.values())
    ]
    versions = materialise(
        reduce(DataFrame.unionByName, ranked_sources)
        .groupBy(*_KEYS, "rank")
        .agg(*_max_metric_columns(), F.count("*").alias("records"))
    )
    count_rows = versions.groupBy("rank", F.isnotnull("ts")).sum("records").collect()
    counts = Counter({(rank, has_ts): count for rank, has_ts, count in count_rows})
    for rank, name in enumerate(sources):
        print(
            f"Source {name}: {counts[rank, True]} accepted, {counts[rank, False]} ignored"
        )

    history = (
        versions.filter("ts IS NOT NULL")
        .groupBy(*_KEYS)
        .agg(
            *[F.min_by(name, "rank").alias(name) for name in METRICS],
            F.get(F.lit(list(sources)), F.min("rank")).alias("best_source"),
            F.count("*").cast("int").alias("source_count"),
        )
    )
    table = UpsertTable(
        history.sparkSession,
        folder,
        f"{_SAMPLE_SCHEMA}, best_source STRING, source_count INT",
        _KEYS,
    )
    table.replace(table.next_version, history)
    return table.read()
