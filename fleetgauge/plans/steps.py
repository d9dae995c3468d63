"""Individual steps of the sampler and the main job, runnable in isolation to inspect a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics import ratio
from fleetgauge.functions import times, units
from fleetgauge.functions.logblocks import format_block
from fleetgauge.functions.messages import encode_message
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.samples import with_time
from fleetgauge.operators.shaping import filter_well_formed, decode, mask_groups, shape
from fleetgauge.operators.trailing import filter_latest_window
from fleetgauge.schemas import COUNTERS, METRICS
from fleetgauge.sources.broker import POSITION_COLUMNS
from fleetgauge.sources.tables import append_table, load
from fleetgauge.workspace import materialise, new_scratch_path


def cpu_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CPU metric group from each reading."""
    return shape(load(spark, data_dir, "readings"), "cpu")


def ram_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the memory metric group from each reading."""
    return shape(load(spark, data_dir, "readings"), "ram")


def disk_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the disk metric group from each reading."""
    return shape(load(spark, data_dir, "readings"), "disk")


def net_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the network metric group from each reading."""
    return shape(load(spark, data_dir, "readings"), "net")


def select_metric_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to a sample with only the metric groups enabled for its host."""
    settings = load(spark, data_dir, "samplers").select("host", "metric_groups")
    samples = lookup(
        shape(load(spark, data_dir, "readings")), settings, ["host"], "left"
    )
    return mask_groups(samples).drop("metric_groups")


def bytes_to_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's received traffic in bytes and MiB."""
    readings = load(spark, data_dir, "readings")
    return readings.select(
        "host", "ts", "bytes_recv", units.bytes_to_mb("bytes_recv").alias("recv_mb")
    )


def bytes_to_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's disk usage in bytes and GiB."""
    readings = load(spark, data_dir, "readings")
    return readings.select(
        "host",
        "ts",
        "disk_used_bytes",
        units.bytes_to_gb("disk_used_bytes").alias("disk_used_gb"),
    )


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's timestamp and the ISO string that a sampler sends for it."""
    return load(spark, data_dir, "readings").select(
        "host", "ts", times.time_text("ts").alias("ts_text")
    )


def format_text_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading as a log block."""
    return shape(load(spark, data_dir, "readings")).select(
        "host", "ts", format_block().alias("log_block")
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reading as a JSON message."""
    return shape(load(spark, data_dir, "readings")).select(
        "host", encode_message().alias("msg_value")
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ten fields of each well-formed JSON message."""
    decoded = filter_well_formed(
        decode(load(spark, data_dir, "metric_messages"), "msg_value")
    )
    return decoded.select(*POSITION_COLUMNS, "host", "ts_text", *METRICS)


def project_net_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns that the main job reads."""
    return ratio.select_network_columns(load(spark, data_dir, "raw_metrics"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp string and its parsed value."""
    return with_time(load(spark, data_dir, "raw_metrics")).select(
        "host", "ts_text", "ts"
    )


def replace_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main job's columns, replacing the timestamp string with its parsed value."""
    return with_time(project_net_columns(spark, data_dir)).select("ts", *COUNTERS)


def ratio_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the inbound/outbound traffic ratio to each sample."""
    return ratio.with_ratio(load(spark, data_dir, "raw_metrics"))


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid timestamp, which marks the end of the current window."""
    return window_bounds(spark, data_dir).select(F.col("window_end").alias("latest_ts"))


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominal bounds of the current window."""
    return ratio.count_loaded_samples(load(spark, data_dir, "raw_metrics")).select(
        "window_start", "window_end"
    )


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter samples to the current window."""
    return filter_latest_window(load(spark, data_dir, "raw_metrics")).select(
        "host", "ts", *METRICS
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the main job loads and those within its window."""
    return ratio.describe_run(load(spark, data_dir, "raw_metrics")).select(
        "rows_loaded", "rows_in_window"
    )


def _compute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio.compute_trailing_ratio(load(spark, data_dir, "raw_metrics"))


def observed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sample timestamps in the current window."""
    return _compute_summary(spark, data_dir).select("window_start_ts", "window_end_ts")


def points_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in the current window."""
    return _compute_summary(spark, data_dir).select("points_count")


def avg_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean traffic ratio in the current window."""
    return _compute_summary(spark, data_dir).select("avg_ratio_in_out")


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether a run would write a summary for each host, which requires a valid timestamp."""
    samples = load(spark, data_dir, "raw_metrics")
    host_counts = samples.groupBy("host").agg(F.count("*").alias("rows_loaded"))
    host_summaries = null_safe_join(
        host_counts, ratio.compute_trailing_ratio(samples, ["host"]), ["host"], "left"
    )
    return host_summaries.select(
        "host", "rows_loaded", F.isnotnull("points_count").alias("has_summary")
    )


def summary_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary for database export, with its window bounds as strings."""
    return ratio.with_text_bounds(_compute_summary(spark, data_dir))


def summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the summary twice to simulate a rerun and return the table with both rows."""
    output_path = new_scratch_path(spark, "summaries")
    append_table(_compute_summary(spark, data_dir), output_path)
    return append_table(_compute_summary(spark, data_dir), output_path)


def console_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the summary without truncation and return it."""
    summary = materialise(_compute_summary(spark, data_dir))
    summary.show(truncate=False)
    return summary
