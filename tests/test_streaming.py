"""Tests that streaming jobs match batch results across micro-batch boundaries, late data, restarts and crashes."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.analytics.ratio import compute_trailing_ratio
from fleetgauge.jobs.loading import iter_daily_loads
from fleetgauge.operators.joins import BROADCAST_SETTING
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.sources.broker import FolderBroker, Subscription
from fleetgauge.sources.catalog import ExternalTable
from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.sources.tables import load
from fleetgauge.streaming.archive import ZoneMappedTable
from fleetgauge.streaming.backfill import replay_by_day
from fleetgauge.streaming.delivery import DeliveryReconciler, build_delivery_events
from fleetgauge.streaming.deployment import Deployment, SamplerSettings
from fleetgauge.streaming.filters import SampleDeduplicator, LateRowSplitter
from fleetgauge.streaming.hosts import LatestValues, PressureAlerts, SamplerSessions
from fleetgauge.streaming.ingest import FileIngest, TopicCopy, TopicIngest, TopicSummary
from fleetgauge.streaming.ratio import HostRatios, SiteRatios
from fleetgauge.streaming.sampler import FanOut, ShapeSamples
from fleetgauge.streaming.senders import HeavySenders
from fleetgauge.streaming.traffic import DailyTraffic
from tests.support import (
    Inbox,
    assert_matches_sql,
    ts_at,
    make_df,
    make_record,
    sample,
    read_stored_rows,
    collect_sorted,
)


def run_until_crash(job, stream, max_writes):
    """Run a job and inject a failure when it exceeds ``max_writes`` writes, or otherwise before the batch commits."""
    original_publish = AtomicFolder.publishing
    original_store = job.store
    remaining_writes = iter(range(max_writes))

    def publish_or_fail(folder, name):
        if next(remaining_writes, None) is None:
            raise InterruptedError("lost power")
        return original_publish(folder, name)

    def store_then_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise InterruptedError("lost power")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(AtomicFolder, "publishing", publish_or_fail)
        patch.setattr(job, "store", store_then_fail)
        job.catch_up(stream)


@pytest.fixture
def rough_ride(spark, awkward_dir, tmp_path):
    """Return a runner that streams shuffled tables to a job in three chunks, with injected failures.

    The job crashes and restarts during the second chunk's writes and after the third chunk's writes.
    """

    def run_with_failures(job_class, *tables, source=None, order_by=None, **options):
        inboxes = [Inbox(tmp_path, name) for name in tables]
        table_rows = [read_stored_rows(awkward_dir, name) for name in tables]
        for rows in table_rows:
            random.Random(6).shuffle(rows)
            if order_by:
                rows.sort(key=lambda row: row[order_by])

        def create_job_and_stream():
            stream = source(*inboxes) if source else inboxes[0].stream(spark)
            return job_class(spark, f"{tmp_path}/job", **options), stream

        for chunk, max_writes in enumerate([None, 1, 99]):
            for inbox, rows in zip(inboxes, table_rows):
                inbox.drop(rows[len(rows) * chunk // 3 : len(rows) * (chunk + 1) // 3])
            if max_writes:
                run_until_crash(*create_job_and_stream(), max_writes)
            job, stream = create_job_and_stream()
            job.catch_up(stream)
        return create_job_and_stream()[0]

    return run_with_failures


def test_topic_ingest_and_summary(spark, rough_ride, awkward_dir):
    def read_topic(inbox):
        return FolderBroker(str(inbox.path)).subscribe(spark)

    job = rough_ride(TopicSummary, "metric_messages", source=read_topic)
    assert_matches_sql(
        job.samples.read().drop("sample_date", "batch_id"), "stream_ingest", awkward_dir
    )
    assert_matches_sql(job.current(), "stream_topic_to_summary", awkward_dir)
    assert job.summaries.read().count() == 3
    records = (
        load(spark, awkward_dir, "metric_messages")
        .filter("topic = 'system-metrics'")
        .distinct()
    )
    unmatched_df = records.join(
        job.samples.read(), ["msg_partition", "msg_offset"], "left_anti"
    )
    assert collect_sorted(job.rejects.read(), *records.columns) == collect_sorted(
        unmatched_df, *records.columns
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_site_ratios(spark, rough_ride, awkward_dir, configure, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    job = rough_ride(
        SiteRatios, "raw_metrics", samplers=load(spark, awkward_dir, "samplers")
    )
    assert_matches_sql(job.windows.read(), "stream_site_ratio_windows", awkward_dir)


def test_late_rows(spark, rough_ride, awkward_dir):
    job = rough_ride(LateRowSplitter, "raw_metrics", order_by="landed_at")
    late_df = job.late.read()
    lateness_df = late_df.select("host", "ts", "landed_at", "anchor_ts", "behind_us")
    assert_matches_sql(lateness_df, "stream_late_rows", awkward_dir)
    combined_df = job.on_time.read().unionByName(late_df, allowMissingColumns=True)
    assert collect_sorted(combined_df, *job.on_time.columns) == collect_sorted(
        filter_valid_times(load(spark, awkward_dir, "raw_metrics")).drop("us")
    )


def test_sample_deduplication(rough_ride, awkward_dir):
    job = rough_ride(SampleDeduplicator, "raw_metrics")
    assert_matches_sql(
        job.samples.read().drop("batch_id"), "stream_dedup_samples", awkward_dir
    )


def test_sessions(rough_ride, awkward_dir):
    assert_matches_sql(
        rough_ride(SamplerSessions, "raw_metrics").current(),
        "stream_sampler_sessions",
        awkward_dir,
    )


def test_latest_values(rough_ride, awkward_dir):
    assert_matches_sql(
        rough_ride(LatestValues, "raw_metrics").hosts.read(),
        "stream_latest_state",
        awkward_dir,
    )


def test_late_readings_retract_pressure_alerts(rough_ride, awkward_dir):
    alerts = rough_ride(PressureAlerts, "readings").alerts
    assert_matches_sql(alerts.read(), "stream_pressure_alerts", awkward_dir)
    key_columns = ("host", "resource", "slot_start")
    assert set(collect_sorted(alerts.read(before=1), *key_columns)) - set(
        collect_sorted(alerts.read(), *key_columns)
    )


def test_daily_traffic(rough_ride, awkward_dir):
    assert_matches_sql(
        rough_ride(DailyTraffic, "readings").days.read(),
        "stream_daily_traffic",
        awkward_dir,
    )


def test_delivery_reconciliation(spark, rough_ride, awkward_dir):
    def read_delivery_events(message_inbox, sample_inbox):
        return build_delivery_events(
            message_inbox.stream(spark), sample_inbox.stream(spark)
        )

    job = rough_ride(
        DeliveryReconciler,
        "metric_messages",
        "raw_metrics",
        source=read_delivery_events,
    )
    assert_matches_sql(job.matches.read(), "stream_delivery_match", awkward_dir)
    unmatched_df = job.matches.read().filter("match_count = 0")
    assert collect_sorted(job.undelivered.read()) == collect_sorted(
        unmatched_df, *job.undelivered.columns
    )


def run_batches(spark, tmp_path, job, table, batches):
    """Run a job with a processing-time trigger and process the given batches one at a time."""
    inbox = Inbox(tmp_path, table)
    query = job.start(inbox.stream(spark), interval_s=0)
    try:
        for rows in batches:
            inbox.drop(rows)
            query.processAllAvailable()
    finally:
        query.stop()
    return job


def test_late_row_is_counted_without_moving_window_end(spark, tmp_path):
    batches = [
        [sample(0), sample(300), sample(600), sample(0, host="idle")],
        [sample(900)],
        [sample(200), sample(400)],
    ]
    job = run_batches(
        spark, tmp_path, HostRatios(spark, f"{tmp_path}/job"), "raw_metrics", batches
    )
    assert collect_sorted(
        job.summaries.read(),
        "host",
        "batch_id",
        "window_start_ts",
        "window_end_ts",
        "points_count",
    ) == [
        ("a", 0, ts_at(300), ts_at(600), 2),
        ("a", 1, ts_at(600), ts_at(900), 2),
        ("a", 2, ts_at(400), ts_at(900), 3),
        ("idle", 0, ts_at(0), ts_at(0), 1),
    ]


def test_topic_summary_starts_at_first_valid_timestamp_and_skips_expired_batches(
    spark, tmp_path
):
    timestamps = [
        "x",
        ts_at(0).isoformat(),
        ts_at(500).isoformat(),
        "x",
        ts_at(700).isoformat(),
    ]
    batches = [
        [make_record(offset, f'{{"timestamp": "{ts}"}}')]
        for offset, ts in enumerate(timestamps)
    ]
    job = run_batches(
        spark,
        tmp_path,
        TopicSummary(spark, f"{tmp_path}/job"),
        "metric_messages",
        batches,
    )
    summaries = collect_sorted(
        job.summaries.read(), "batch_id", "points_count", "oldest_batch"
    )
    assert summaries == [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 2, 2)]


def test_rows_with_same_arrival_time_do_not_mark_each_other_late_across_batches(
    spark, tmp_path
):
    batches = [
        [sample(700, landed=1), sample(5000, landed=2)],
        [sample(101, landed=2)],
        [sample(100, landed=2)],
    ]
    job = run_batches(
        spark,
        tmp_path,
        LateRowSplitter(spark, f"{tmp_path}/job"),
        "raw_metrics",
        batches,
    )
    assert collect_sorted(job.late.read(), "ts", "anchor_ts") == [
        (ts_at(100), ts_at(700))
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    batches = [[sample(0), sample(1800), sample(2701)], [sample(900)]]
    job = run_batches(
        spark,
        tmp_path,
        SamplerSessions(spark, f"{tmp_path}/job"),
        "raw_metrics",
        batches,
    )
    assert collect_sorted(job.current(), "first_ts", "last_ts", "row_count") == [
        (ts_at(0), ts_at(1800), 3),
        (ts_at(2701), ts_at(2701), 1),
    ]


def test_late_reading_updates_next_day_traffic(spark, tmp_path):
    def make_reading(hours, bytes_recv):
        return {
            "host": "a",
            "ts": ts_at(3600 * hours),
            "bytes_recv": bytes_recv,
            "bytes_sent": 0,
        }

    batches = [
        [make_reading(0, 10), make_reading(30, 50), make_reading(60, 55)],
        [make_reading(5, 70)],
    ]
    job = run_batches(
        spark, tmp_path, DailyTraffic(spark, f"{tmp_path}/job"), "readings", batches
    )
    daily_totals = collect_sorted(
        job.days.read(), "sample_date", "recv_bytes", "reboot_count"
    )
    assert [totals for _, *totals in daily_totals] == [[60, 0], [50, 1], [5, 0]]


def test_heavy_sender_counts_stay_within_error_bound_with_few_counters(spark, tmp_path):
    def make_sender_batch(batch_id, **heavy_counts):
        return [f"quiet-{batch_id}-{n % 100}" for n in range(900)] + list(
            Counter(heavy_counts).elements()
        )

    senders = [
        make_sender_batch(0, early=400, steady=80),
        make_sender_batch(1, steady=80, modest=60),
        make_sender_batch(2, steady=80) + [None] * 300,
    ]
    batches = [[make_record(0, None, host=host) for host in hosts] for hosts in senders]
    job = run_batches(
        spark,
        tmp_path,
        HeavySenders(spark, f"{tmp_path}/job", counters=40),
        "metric_messages",
        batches,
    )

    exact_counts = Counter(host for hosts in senders for host in hosts)
    heavy_hitters = job.above(0.05).collect()
    assert job.summary.read().count() == 40
    assert {row.host for row in heavy_hitters} == {"early", "steady", None}
    for row in heavy_hitters:
        assert row.total_count == exact_counts.total()
        assert (
            0 <= exact_counts[row.host] - row.message_count <= exact_counts.total() / 41
        )


def test_subscription_sets_starting_offsets_and_batch_size(spark, tmp_path):
    inbox = Inbox(tmp_path, "metric_messages")
    inbox.drop([make_record(offset, "{}", topic="trial") for offset in range(4)])
    inbox.drop(
        [make_record(0, "{}", topic="trial", msg_partition=1), make_record(9, "{}")]
    )
    records = FolderBroker(str(inbox.path)).subscribe(
        spark, Subscription("trial", {0: 2}, batch_limit=1)
    )
    job = TopicIngest(spark, f"{tmp_path}/job").catch_up(records)
    assert collect_sorted(job.samples.read(), "msg_partition", "msg_offset") == [
        (0, 2),
        (0, 3),
        (1, 0),
    ]
    assert job.samples.batch_ids == {0, 1}


def test_compaction_copies_each_ingested_sample_once(spark, tmp_path):
    job = TopicIngest(spark, str(tmp_path), may_repeat=False)
    for batch_id in range(5):
        job.store(
            make_df(
                spark,
                "metric_messages",
                [make_record(batch_id, '{"timestamp": "2024-03-31T02:00:00"}')],
            ),
            batch_id,
        )
        if batch_id in (2, 4):
            for _ in range(2):
                TopicIngest(spark, str(tmp_path)).compact()
    compacted_df = TopicIngest(spark, str(tmp_path)).compacted.read()
    assert collect_sorted(compacted_df.drop("batch_id")) == collect_sorted(
        job.samples.read().drop("batch_id")
    )
    assert len(compacted_df.inputFiles()) == 2


def test_backfill_writes_summary_per_host_and_arrival_date(
    spark, awkward_dir, tmp_path
):
    samples = load(spark, awkward_dir, "raw_metrics")
    for _ in range(2):
        job = HostRatios(spark, str(tmp_path))
        replay_by_day(job, samples)

    daily_loads = list(iter_daily_loads(samples))
    assert job.summaries.batch_ids == set(range(len(daily_loads)))
    for batch_id, (day, load_df) in enumerate(daily_loads):
        updated_hosts = {row.host for row in filter_valid_times(load_df).collect()}
        ratios_to_date = collect_sorted(
            compute_trailing_ratio(
                samples.filter(f"date(landed_at) <= '{day}'"), ["host"]
            )
        )
        expected = [
            (*row[:-1], pytest.approx(row[-1]))
            for row in ratios_to_date
            if row[0] in updated_hosts
        ]
        assert (
            collect_sorted(job.summaries.read(batch_id, batch_id).drop("batch_id"))
            == expected
        )


def test_topic_copy_preserves_raw_bytes_across_restarts(spark, rough_ride, awkward_dir):
    job = rough_ride(
        TopicCopy,
        "metric_messages",
        source=lambda inbox: FolderBroker(str(inbox.path)).subscribe(spark),
    )
    assert_matches_sql(
        job.records.read().drop("batch_id"), "kafka_subscribe", awkward_dir
    )


def test_rows_written_scale_with_batch_size_not_window_size(spark, tmp_path):
    batches = [[sample(n) for n in range(500)], [sample(700)], [sample(1250)]]
    job = run_batches(
        spark, tmp_path, HostRatios(spark, f"{tmp_path}/job"), "raw_metrics", batches
    )
    assert collect_sorted(job.summaries.read(), "batch_id", "points_count") == [
        (0, 500),
        (1, 400),
        (2, 2),
    ]
    assert job.samples.read(1).count() == 2
    assert not any("batch_id=0" in file for file in job.held().inputFiles())


def test_zone_map_prunes_non_overlapping_batches(spark, tmp_path):
    def add_batch(batch_id, *offsets):
        archive = ZoneMappedTable(
            spark, f"{tmp_path}/past", "zone BIGINT, offset BIGINT", "zone", "offset"
        )
        return archive.add(
            batch_id,
            make_df(spark, "zone BIGINT, offset BIGINT", [(0, n) for n in offsets]),
        )

    assert [add_batch(n, 10 * n, 10 * n + 9).inputFiles() for n in range(4)] == [[]] * 4
    assert collect_sorted(add_batch(4, 19), "offset") == [(10,), (19,)]


def test_batch_out_of_arrival_order_raises(spark, tmp_path):
    batches = [[sample(700, landed=5)], [sample(0, landed=4)]]
    with pytest.raises(StreamingQueryException, match="out of order"):
        run_batches(
            spark,
            tmp_path,
            LateRowSplitter(spark, f"{tmp_path}/job"),
            "raw_metrics",
            batches,
        )


def test_deployment_resumes_interrupted_load_before_starting_next(
    spark, tmp_path, capsys
):
    def replay():
        settings = SamplerSettings("net", kafka_enabled=True)
        return Deployment(
            spark, str(tmp_path), settings, "resumed", "resumed_ratios"
        ).replay(readings)

    def simulate_crash(*_):
        raise InterruptedError("lost power")

    timestamps = [ts_at(0), ts_at(0), ts_at(86_400)]
    readings = make_df(
        spark,
        "readings",
        [{"ts": ts, "bytes_recv": 2**21, "bytes_sent": 2**20} for ts in timestamps],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(ExternalTable, "announce", simulate_crash)
        replay()
    expected = [
        (ts_at(0).date(), 2, 2, 4, ts_at(0), ts_at(0), 2, 2.0),
        (timestamps[2].date(), 3, 3, 6, timestamps[2], timestamps[2], 1, 2.0),
    ]
    assert collect_sorted(replay()) == collect_sorted(replay()) == expected
    assert collect_sorted(spark.table("resumed_ratios")) == [
        row[4:] for row in expected
    ]
    assert capsys.readouterr().out.count("|row_no|") == 4
