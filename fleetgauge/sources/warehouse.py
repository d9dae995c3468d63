"""Read and write the warehouse's delimited text tables of samples and summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.delimited import (
    sanitise_field,
    join_fields,
    get_number_field,
    split_fields,
    get_text_field,
)
from fleetgauge.functions.times import parse_time, time_text
from fleetgauge.operators.samples import with_time
from fleetgauge.schemas import METRICS
from fleetgauge.sources.labelled import append_labelled, read_labelled
from fleetgauge.sources.tables import append_table
from fleetgauge.sources.textfiles import TextFiles

# Characters that would corrupt the host field. They are percent-encoded, "%" first to avoid double encoding.
_HOST_ESCAPES = "%+\\\x01\r\n"


def _metric_fields() -> list[Column]:
    return [
        get_number_field("fields", index).alias(name)
        for index, name in enumerate(METRICS, start=1)
    ]


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed sample. A missing or malformed field becomes null without affecting the others."""
    ts_text = F.nullif(get_text_field("fields", 0), F.lit(""))
    fields = lines.withColumn("fields", split_fields("line")).withColumn(
        "ts_text", ts_text
    )
    return with_time(fields).select(
        "file_path", "host", "ts_text", "ts", *_metric_fields()
    )


def compact_samples(spark: SparkSession, files: TextFiles, table: str) -> DataFrame:
    """Compact small text files by appending their samples to a typed table with fewer, larger files, and return it."""
    return append_table(parse_samples(files.lines(spark).hint("rebalance")), table)


def export_samples(samples: DataFrame, folder: str) -> None:
    """Append samples as ten-field lines for consumers of the legacy format."""
    append_labelled(
        samples.select(
            "host", join_fields(sanitise_field("ts_text"), *METRICS).alias("text")
        ),
        folder,
    )


def read_exported_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported line with its host and ten parsed fields."""
    lines = read_labelled(spark, folder, "host STRING").withColumn(
        "fields", split_fields("text")
    )
    return lines.select(
        "host",
        F.col("text").alias("line_text"),
        get_text_field("fields", 0).alias("ts_text"),
        *_metric_fields(),
    )


def append_summaries(summaries: DataFrame, folder: str) -> None:
    """Append one line per host summary. The host is the last field so that four-column readers ignore it."""
    host = F.col("host")
    for character in _HOST_ESCAPES:
        host = F.replace(host, F.lit(character), F.lit(f"%{ord(character):02X}"))
    bounds = [time_text(name, " ") for name in ("window_start_ts", "window_end_ts")]
    summaries.select(
        join_fields(*bounds, "points_count", "avg_ratio_in_out", host)
    ).write.mode("append").text(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read summaries from a text table. The host is null for four-field lines."""
    lines = spark.read.text(folder).select(split_fields("value").alias("fields"))
    return lines.select(
        F.url_decode(get_text_field("fields", 4)).alias("host"),
        parse_time(get_text_field("fields", 0)).alias("window_start_ts"),
        parse_time(get_text_field("fields", 1)).alias("window_end_ts"),
        get_text_field("fields", 2).try_cast("long").alias("points_count"),
        get_number_field("fields", 3).alias("avg_ratio_in_out"),
    )
