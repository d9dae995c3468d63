"""Preprocessing shared by most jobs: column name standardisation, timestamp parsing and deduplication.

Throughout the library, ``us`` is a row's sample time in microseconds since the Unix epoch.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import evaluate_once
from fleetgauge.functions.times import (
    floor_to,
    parse_time,
    format_to_seconds,
    to_micros,
)


def strip_qualifiers(df: DataFrame) -> DataFrame:
    """Rename ``table.column`` to ``column``, as some JDBC sources qualify every name."""
    names = [name.rpartition(".")[2] or name for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"column names collide without their qualifiers: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def standardise_columns(df: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Standardise an external sample table's column names, raising if a required column is missing.

    The time column may be ``ts_text``, ``timestamp`` or ``ts``. Only a ``timestamp_ntz`` ``ts`` is not reparsed.
    """
    df = strip_qualifiers(df)
    df = df.toDF(*map(str.lower, df.columns))
    time_col = "ts" if ("ts", "timestamp_ntz") in df.dtypes else "ts_text"
    source_time_cols = [
        name for name in ("ts_text", "timestamp", "ts") if name in df.columns
    ]
    if time_col == "ts_text" and source_time_cols:
        df = df.withColumn("ts_text", F.col(source_time_cols[0]).cast("string")).drop(
            "timestamp", "ts"
        )
    missing_cols = [
        name for name in (time_col, *required_cols) if name.lower() not in df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"the sample table lacks the columns: {', '.join(missing_cols)}"
        )
    return df


def with_time(samples: DataFrame) -> DataFrame:
    """Parse ``ts_text`` into ``ts``, null where malformed. Input that already has ``ts`` is returned unchanged."""
    if "ts" in samples.columns:
        return samples
    return samples.withColumn("ts", evaluate_once(parse_time("ts_text")))


def with_date(samples: DataFrame) -> DataFrame:
    """Add ``ts`` and the partition column ``sample_date``, both recommended when storing a sample table."""
    return with_time(samples).withColumn("sample_date", F.col("ts").cast("date"))


def filter_valid_times(samples: DataFrame) -> DataFrame:
    """Return the samples that have a valid timestamp, with ``ts`` and ``us`` added."""
    return with_time(samples).filter("ts IS NOT NULL").withColumn("us", to_micros("ts"))


def filter_time_range(samples: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the samples with ``start < ts <= end``.

    The bounds are also applied to the stored columns, which enables partition pruning and
    row-group skipping and avoids parsing older timestamp strings.
    """
    if "sample_date" in samples.columns:
        samples = samples.filter(
            F.col("sample_date").between(start.cast("date"), end.cast("date"))
        )
    if "ts" not in samples.columns:
        samples = samples.filter(F.col("ts_text") >= format_to_seconds(start))
    return with_time(samples).filter((F.col("ts") > start) & (F.col("ts") <= end))


def deduplicate_points(samples: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate by host and timestamp, taking each metric's maximum, then drop rows missing any metric."""
    max_exprs = [F.max(name).alias(name) for name in metrics]
    valid_samples = filter_valid_times(samples.dropna(how="all", subset=metrics))
    return valid_samples.groupBy("host", "us").agg(*max_exprs).dropna(subset=metrics)


def compute_slot_means(samples: DataFrame, metric: str, width: int) -> DataFrame:
    """Return a metric's ``mean`` per host and clock-aligned ``slot`` of ``width`` microseconds, including duplicates."""
    slot = floor_to("us", width).alias("slot")
    return (
        filter_valid_times(samples.dropna(subset=metric))
        .groupBy("host", slot)
        .agg(F.avg(metric).alias("mean"))
    )
