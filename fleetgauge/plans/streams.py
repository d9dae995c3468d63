"""Entry points that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.schemas import COUNTERS
from fleetgauge.sources.broker import FolderBroker
from fleetgauge.sources.catalog import create_scratch_database
from fleetgauge.sources.staging import finished_files
from fleetgauge.sources.tables import load, load_stream, stream_path
from fleetgauge.streaming import (
    backfill,
    delivery,
    filters,
    hosts,
    ingest,
    ratio,
    sampler,
    senders,
    traffic,
)
from fleetgauge.streaming.deployment import (
    RESULT_TABLE,
    SAMPLE_TABLE,
    Deployment,
    SamplerSettings,
)
from fleetgauge.workspace import new_scratch_path


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderBroker(stream_path(data_dir, "metric_messages")).subscribe(spark)


def stream_shape_samples(
    spark: SparkSession, data_dir: str, groups: str = " NET, cpu,,gpu,cpu"
) -> DataFrame:
    """Convert readings to samples for the comma-separated ``groups``, parsed leniently as the default shows."""
    job = sampler.ShapeSamples(spark, new_scratch_path(spark, "shaped"), groups)
    return (
        job.catch_up(load_stream(spark, data_dir, "readings"))
        .samples.read()
        .drop("batch_id")
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route samples to logs and topics using each host's settings and return the delivered records."""
    job = sampler.FanOut(
        spark, new_scratch_path(spark, "fan-out"), load(spark, data_dir, "samplers")
    )
    return job.catch_up(load_stream(spark, data_dir, "readings")).deliveries()


def kafka_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the metrics topic and return every record unchanged."""
    job = ingest.TopicCopy(spark, new_scratch_path(spark, "topic-copy"))
    return job.catch_up(_topic(spark, data_dir)).records.read().drop("batch_id")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the metrics topic and return the sample table."""
    job = ingest.TopicIngest(spark, new_scratch_path(spark, "topic-ingest"))
    return (
        job.catch_up(_topic(spark, data_dir))
        .samples.read()
        .drop("sample_date", "batch_id")
    )


def json_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fully written staging files and return the sample table."""
    lines = finished_files(
        stream_path(data_dir, "staged_files"), packed=True
    ).stream_lines(spark)
    job = ingest.FileIngest(
        spark, new_scratch_path(spark, "file-ingest"), may_hold_exports=False
    )
    return job.catch_up(lines).samples.read().drop("ts", "sample_date", "batch_id")


def stream_topic_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest summary of the metrics topic, treated as a single time series."""
    job = ingest.TopicSummary(spark, new_scratch_path(spark, "topic-summary"))
    return job.catch_up(_topic(spark, data_dir)).current()


def sampler_to_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end for each reading date and report the resulting log, table and summary."""
    base_path = new_scratch_path(spark, "deployment")
    database = create_scratch_database(spark, f"{base_path}/warehouse")
    settings = SamplerSettings("cpu,net", "metrics.log", kafka_enabled=True)
    deployment = Deployment(
        spark,
        base_path,
        settings,
        f"{database}.{SAMPLE_TABLE}",
        f"{database}.{RESULT_TABLE}",
    )
    return deployment.replay(load(spark, data_dir, "readings"))


def stream_trailing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traffic ratio summary for each host."""
    job = ratio.HostRatios(spark, new_scratch_path(spark, "live-ratios"))
    return job.catch_up(load_stream(spark, data_dir, "raw_metrics")).current()


def stream_trailing_ratio_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all per-host summary updates, with one batch per ingestion date."""
    job = ratio.HostRatios(spark, new_scratch_path(spark, "ratio-feed"))
    backfill.replay_by_day(
        job,
        load(spark, data_dir, "raw_metrics").select(
            "host", "ts_text", *COUNTERS, "landed_at"
        ),
    )
    return job.summaries.read()


def stream_site_ratio_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's traffic ratio over ten-minute windows with a one-minute slide."""
    job = ratio.SiteRatios(
        spark, new_scratch_path(spark, "site-ratios"), load(spark, data_dir, "samplers")
    )
    return job.catch_up(load_stream(spark, data_dir, "raw_metrics")).windows.read()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that arrived too late to be included in their host's window."""
    job = filters.LateRowSplitter(spark, new_scratch_path(spark, "late-rows"))
    # The job requires batches in ingestion order, which the stored table's files do not follow.
    backfill.replay_by_day(job, load(spark, data_dir, "raw_metrics"))
    return job.late.read().select("host", "ts", "landed_at", "anchor_ts", "behind_us")


def stream_dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sample stream by dropping redelivered records."""
    job = filters.SampleDeduplicator(spark, new_scratch_path(spark, "first-copies"))
    return (
        job.catch_up(load_stream(spark, data_dir, "raw_metrics"))
        .samples.read()
        .drop("batch_id")
    )


def stream_sampler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each host's sampler was running."""
    job = hosts.SamplerSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(load_stream(spark, data_dir, "raw_metrics")).current()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per host."""
    job = hosts.LatestValues(spark, new_scratch_path(spark, "latest-values"))
    return job.catch_up(load_stream(spark, data_dir, "raw_metrics")).hosts.read()


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows in which a resource's utilisation stayed above 90 percent."""
    job = hosts.PressureAlerts(spark, new_scratch_path(spark, "pressure"))
    return job.catch_up(load_stream(spark, data_dir, "readings")).alerts.read()


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes transferred and reboot counts by host and day."""
    job = traffic.DailyTraffic(spark, new_scratch_path(spark, "daily-traffic"))
    return job.catch_up(load_stream(spark, data_dir, "readings")).days.read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message to the rows ingested for it within the delivery deadline."""
    events = delivery.build_delivery_events(
        *[
            load_stream(spark, data_dir, name)
            for name in ("metric_messages", "raw_metrics")
        ]
    )
    return (
        delivery.DeliveryReconciler(spark, new_scratch_path(spark, "delivery"))
        .catch_up(events)
        .matches.read()
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: hosts that sent at least 1% of all records."""
    job = senders.HeavySenders(spark, new_scratch_path(spark, "heavy-senders"))
    return job.catch_up(load_stream(spark, data_dir, "metric_messages")).above(0.01)
