"""Traffic, gauge and fleet inventory reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import gauges, inventory, segments, sketches, traffic
from fleetgauge.sizing import small_tasks
from fleetgauge.sources.tables import append_table, load
from fleetgauge.workspace import new_scratch_path


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and rates per sampling interval."""
    return traffic.compute_interval_rates(load(spark, data_dir, "raw_metrics"))


def boot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's uptime periods between reboots."""
    return traffic.find_uptime_periods(load(spark, data_dir, "raw_metrics"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by host and clock hour."""
    return traffic.aggregate_hourly_traffic(load(spark, data_dir, "raw_metrics"))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by traffic for each day."""
    return traffic.find_busiest_hosts(load(spark, data_dir, "raw_metrics"))


def bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th-percentile bandwidth per site."""
    return traffic.compute_site_bandwidth_p95(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def gauge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard rollup table."""
    samples = load(spark, data_dir, "raw_metrics")
    with small_tasks(samples):
        return append_table(
            gauges.compute_rollups(samples), new_scratch_path(spark, "rollups")
        )


def time_weighted_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted daily CPU load per host."""
    return gauges.summarise_daily_cpu(load(spark, data_dir, "raw_metrics"))


def minute_grid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CPU load to one-minute boundaries."""
    return gauges.interpolate_cpu_by_minute(load(spark, data_dir, "raw_metrics"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the CPU time series for charting."""
    return gauges.downsample_for_chart(load(spark, data_dir, "raw_metrics"))


def utilisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise typical and peak resource utilisation per host."""
    return gauges.summarise_utilisation(load(spark, data_dir, "raw_metrics"))


def site_memory_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and used memory per site over time."""
    return gauges.aggregate_site_memory(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def cpu_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPU sample with its exponentially weighted moving average."""
    return gauges.smoothed_cpu(load(spark, data_dir, "raw_metrics"))


def series_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compressed archive of memory usage."""
    return append_table(
        segments.compress(load(spark, data_dir, "raw_metrics")),
        new_scratch_path(spark, "archive"),
    )


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each registered host's time series."""
    return inventory.find_sampling_gaps(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hosts as live, silent, never seen or unregistered."""
    return inventory.classify_host_states(
        load(spark, data_dir, "raw_metrics"), load(spark, data_dir, "samplers")
    )


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each host's memory and disk capacity."""
    history_df = inventory.build_capacity_history(load(spark, data_dir, "raw_metrics"))
    return append_table(history_df, new_scratch_path(spark, "capacity"))


def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily percentiles."""
    return sketches.estimate_daily_quantiles(load(spark, data_dir, "raw_metrics"))


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per hour and trailing day from persisted hourly sketches."""
    hourly_sketches = sketches.build_hourly_host_sketches(
        load(spark, data_dir, "raw_metrics")
    )
    return sketches.estimate_active_hosts(
        append_table(hourly_sketches, new_scratch_path(spark, "host-sketches"))
    )
