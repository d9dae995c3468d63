"""Plans for the traffic-ratio job and related reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import ratio, replay
from fleetgauge.jobs import net_ratio
from fleetgauge.operators.trailing import filter_latest_window
from fleetgauge.schemas import SUMMARY_FIELDS_DDL
from fleetgauge.sources.commits import empty_table
from fleetgauge.sources.tables import append_table, load, read_table, table_path
from fleetgauge.sources.textfiles import TextFiles
from fleetgauge.workspace import new_scratch_path


def net_ratio_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job once, treating all hosts as one series, and return the result table."""
    output_path = new_scratch_path(spark, "net-ratio")
    if net_ratio.summarise_table(
        spark, table_path(data_dir, "raw_metrics"), output_path
    ):
        return read_table(spark, output_path, SUMMARY_FIELDS_DDL)
    return empty_table(spark, SUMMARY_FIELDS_DDL)


def trailing_ratio_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-host summary job once and return the result table."""
    return net_ratio.summarise_series(
        spark,
        table_path(data_dir, "raw_metrics"),
        new_scratch_path(spark, "host-ratios"),
    )


def warehouse_net_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the warehouse text files per host and read the result back from a text table."""
    files = TextFiles(table_path(data_dir, "warehouse_files"), packed=True)
    return net_ratio.summarise_warehouse(
        spark, files, new_scratch_path(spark, "warehouse-ratios")
    )


def readings_to_net_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from readings through messages and the sample table to per-host summaries."""
    return net_ratio.summarise_readings(
        load(spark, data_dir, "readings"), new_scratch_path(spark, "chain")
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the input rows and the window that a run of the main job would process."""
    return ratio.describe_run(load(spark, data_dir, "raw_metrics"))


def earliest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the five earliest samples."""
    return net_ratio.preview(load(spark, data_dir, "raw_metrics"), 5)


def window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the twenty earliest samples in the latest window."""
    return net_ratio.preview(
        filter_latest_window(load(spark, data_dir, "raw_metrics")), 20
    )


def trailing_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples used to compute each host's summary."""
    return ratio.with_ratio(
        filter_latest_window(
            ratio.select_network_columns(
                load(spark, data_dir, "raw_metrics"), ["host"]
            ),
            ["host"],
        )
    )


def net_ratio_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Compute each host's point-in-time summary at ``as_of``."""
    return ratio.compute_trailing_ratio(
        load(spark, data_dir, "raw_metrics"), ["host"], as_of=as_of
    )


def trailing_ratio_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's summary for window lengths from one minute to one day."""
    return ratio.compute_ratio_by_horizon(load(spark, data_dir, "raw_metrics"))


def trailing_increase_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's traffic ratio from the counter increases within its window."""
    return ratio.compute_increase_ratio(load(spark, data_dir, "raw_metrics"))


def fleet_ratio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the per-host windows to service, site and fleet level."""
    return ratio.compute_ratio_rollup(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def trailing_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the single-series result table for every sample timestamp."""
    history = ratio.compute_ratio_history(load(spark, data_dir, "raw_metrics"))
    return append_table(history, new_scratch_path(spark, "ratio-history"))


def trailing_ratio_history_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-host result table for every sample timestamp."""
    history = ratio.compute_ratio_history(
        load(spark, data_dir, "raw_metrics"), ["host"]
    )
    return append_table(history, new_scratch_path(spark, "host-ratio-history"))


def net_ratio_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the result table by replaying past job runs."""
    replayed_runs = replay.replay_runs(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "job_runs")
    )
    return append_table(replayed_runs, new_scratch_path(spark, "replayed-runs"))


def late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past runs invalidated by late-arriving data, with their corrected results."""
    return replay.find_revised_runs(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "job_runs")
    )
