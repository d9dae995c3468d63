"""Test that late-row detection is exact and avoids sorting most of each batch."""

import random

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.arrivals import arrival_anchors
from fleetgauge.sources.commits import UpsertTable
from fleetgauge.streaming import filters
from tests.support import Inbox, ts_at, make_df, sample, collect_sorted


def test_scans_batch_at_most_three_times_and_sorts_only_late_candidates(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []

    def spy_arrival_anchors(df):
        sorted_row_counts.append(df.count())
        return arrival_anchors(df)

    monkeypatch.setattr(filters, "arrival_anchors", spy_arrival_anchors)
    rows = [*[sample(60 * n) for n in range(600)], sample(5, landed=18_030)]
    inbox = Inbox(tmp_path, "raw_metrics")
    inbox.drop(rows)
    job = filters.LateRowSplitter(spark, f"{tmp_path}/job")
    query = job.start(inbox.stream(spark), once=True)
    query.awaitTermination()
    assert collect_sorted(job.late.read(), "ts", "anchor_ts") == [
        (ts_at(5), ts_at(18_000))
    ]
    assert job.on_time.read().count() == 600
    assert sum(sorted_row_counts) < len(rows) / 10
    assert sum(progress.numInputRows for progress in query.recentProgress) <= 3 * len(
        rows
    )


def test_late_row_split_matches_brute_force_across_slots_and_batches(spark, tmp_path):
    rng = random.Random(3)
    arrival_times = sorted(
        600 * rng.randrange(60) + rng.choice([0, 1, 300, 599]) for _ in range(400)
    )
    lags = [0] * 12 + [-900, 599, 600, 601, 5000]
    rows = [
        (rng.choice([None, "", "a"]), arrival_time - rng.choice(lags), arrival_time)
        for arrival_time in arrival_times
    ]
    job = filters.LateRowSplitter(spark, str(tmp_path))
    for batch_id, batch in enumerate([rows[:200], rows[200:]]):
        samples = [
            sample(event_time, host=host, landed=arrival_time)
            for host, event_time, arrival_time in batch
        ]
        job.store(
            job.prepare(make_df(spark, "raw_metrics", samples).coalesce(1)), batch_id
        )

    expected_late, expected_on_time = [], []
    for host, event_time, arrival_time in rows:
        anchor = max(
            (t for h, t, arrival in rows if h == host and arrival < arrival_time),
            default=event_time,
        )
        if anchor - event_time >= 600:
            expected_late.append(
                (host, ts_at(event_time), ts_at(arrival_time), ts_at(anchor))
            )
        else:
            expected_on_time.append((host, ts_at(event_time), ts_at(arrival_time)))
    columns = ("host", "ts", "landed_at")
    assert sorted(
        collect_sorted(job.late.read(), *columns, "anchor_ts"), key=repr
    ) == sorted(expected_late, key=repr)
    assert sorted(collect_sorted(job.on_time.read(), *columns), key=repr) == sorted(
        expected_on_time, key=repr
    )


def test_reads_state_once_and_caches_late_candidates_before_sorting(
    spark, tmp_path, monkeypatch
):
    job = filters.LateRowSplitter(spark, str(tmp_path))
    job.store(job.prepare(make_df(spark, "raw_metrics", [sample(700)])), 0)
    state_reads = spark.sparkContext.accumulator(0)
    batch_reads = spark.sparkContext.accumulator(0)
    reads_before_sort = []

    def track_reads(df, counter):
        return df.filter(
            F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
        )

    def spy_arrival_anchors(df):
        reads_before_sort.append(batch_reads.value)
        return arrival_anchors(df)

    original_matching = UpsertTable.matching
    monkeypatch.setattr(
        UpsertTable,
        "matching",
        lambda *args, **kwargs: track_reads(
            original_matching(*args, **kwargs), state_reads
        ),
    )
    monkeypatch.setattr(filters, "arrival_anchors", spy_arrival_anchors)
    job.store(
        job.prepare(
            track_reads(
                make_df(spark, "raw_metrics", [sample(0, landed=800)]), batch_reads
            )
        ),
        1,
    )
    assert collect_sorted(job.late.read(), "ts", "anchor_ts") == [
        (ts_at(0), ts_at(700))
    ]
    assert (state_reads.value, reads_before_sort, batch_reads.value) == (1, [2], 3)


def test_tolerates_nulls_and_duplicates_but_rejects_batch_with_out_of_order_slot(
    spark, tmp_path
):
    job = filters.LateRowSplitter(spark, str(tmp_path))
    edge_case_rows = [sample(700, host=None)] * 2 + [
        sample(5, host=None, landed_at=None),
        sample(6, ts_text=None),
    ]
    job.store(job.prepare(make_df(spark, "raw_metrics", edge_case_rows).coalesce(1)), 0)
    with pytest.raises(ValueError, match="out of order"):
        job.store(
            job.prepare(
                make_df(
                    spark,
                    "raw_metrics",
                    [sample(699, host=None), sample(9000, host=None)],
                )
            ),
            1,
        )
    assert collect_sorted(job.on_time.read(), "ts", "batch_id") == [
        (ts_at(5), 0),
        (ts_at(700), 0),
        (ts_at(700), 0),
    ]
    assert job.late.read().isEmpty()
