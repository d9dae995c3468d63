"""Loading, cleaning, repairing and auditing the sample table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import audits
from fleetgauge.jobs import clocks, history, loading, quality
from fleetgauge.jobs.retention import RetainedSamples
from fleetgauge.schemas import METRICS
from fleetgauge.sources.staging import finished_files
from fleetgauge.sources.tables import load, table_path
from fleetgauge.sources.textfiles import TextFiles
from fleetgauge.workspace import new_scratch_path


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily loads to a date-partitioned sample table and summarise each partition."""
    samples = load(spark, data_dir, "raw_metrics")
    output_path = new_scratch_path(spark, "dated-samples")
    daily_batches = [batch_df for _, batch_df in loading.iter_daily_loads(samples)] or [
        samples
    ]
    for batch_df in daily_batches:
        table = loading.append_load(batch_df, output_path)
    return loading.describe_dates(table)


def hourly_ratio_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly ratios from the daily loads, treating the source table as complete."""
    ratios = loading.HourlyRatios(spark, new_scratch_path(spark, "hourly-ratios"))
    ratios.catch_up(load(spark, data_dir, "raw_metrics"), complete_through=date.max)
    return ratios.read()


def sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate samples and return the quarantined rows with their rule violations."""
    base_path = new_scratch_path(spark, "validated")
    invalid_df = quality.validate_samples(
        load(spark, data_dir, "raw_metrics"),
        f"{base_path}/clean",
        f"{base_path}/quarantine",
    )
    return invalid_df.select("host", "ts_text", "landed_at", "reasons")


def raw_metrics_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the sample table deduplicated by host and timestamp."""
    return history.deduplicate(
        load(spark, data_dir, "raw_metrics"), new_scratch_path(spark, "deduplicated")
    )


def clock_skew_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct clock skew in a copy of the sample table and return each row's timestamp in server time."""
    return clocks.repair_clocks(
        load(spark, data_dir, "raw_metrics"), new_scratch_path(spark, "corrected")
    ).drop(*METRICS)


def message_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's messages into the sample history and return the result."""
    target = history.SampleHistory(spark, new_scratch_path(spark, "repaired"))
    target.rebuild(load(spark, data_dir, "raw_metrics"))
    return target.merge(load(spark, data_dir, "metric_messages"))


def source_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the sample table, topic, staging directory and warehouse into a single history."""
    sources = history.build_prioritised_sources(
        load(spark, data_dir, "raw_metrics"),
        load(spark, data_dir, "metric_messages"),
        finished_files(table_path(data_dir, "staged_files"), packed=True).lines(spark),
        TextFiles(table_path(data_dir, "warehouse_files"), packed=True).lines(spark),
    )
    return history.consolidate(sources, new_scratch_path(spark, "consolidated"))


def retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the sample table with old rows downsampled to hourly resolution."""
    retained = RetainedSamples(spark, new_scratch_path(spark, "retained"))
    retained.add(load(spark, data_dir, "raw_metrics"))
    retained.downsample()
    return retained.read()


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per host that were logged but never ingested."""
    return audits.count_undelivered_log_samples(
        load(spark, data_dir, "log_files"), load(spark, data_dir, "raw_metrics")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped, reread and retried records per topic partition."""
    return audits.audit_offsets(load(spark, data_dir, "metric_messages"))


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag and out-of-order arrival per host."""
    return audits.profile_ingestion_lag(load(spark, data_dir, "raw_metrics"))
