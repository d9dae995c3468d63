"""Tests that delivery matching is exact and scans the stored delivery events once."""

import random
from datetime import timedelta

import pytest

from fleetgauge.operators.intervals import over_intervals
from fleetgauge.streaming import delivery
from fleetgauge.workspace import cached
from tests.support import ts_at, make_df, make_record, sample, collect_sorted


def make_message(offset, event_seconds, **overrides):
    return make_record(
        offset, f'{{"timestamp": "{ts_at(event_seconds).isoformat()}"}}', **overrides
    )


def store(job, batch_id, messages, samples):
    tables = make_df(job.spark, "metric_messages", messages), make_df(
        job.spark, "raw_metrics", samples
    )
    job.store(delivery.build_delivery_events(*tables).coalesce(1), batch_id)


def test_matches_events_in_one_scan_and_range_joins_only_ambiguous_records(
    spark, tmp_path, monkeypatch
):
    plans, range_joined_offsets = [], []

    def cached_spy(df):
        plans.append(df.select("*")._jdf.queryExecution().sparkPlan().toString())
        return cached(df)

    def over_intervals_spy(df, intervals, *args):
        range_joined_offsets.extend(collect_sorted(intervals, "msg_offset"))
        return over_intervals(df, intervals, *args)

    monkeypatch.setattr(delivery, "cached", cached_spy)
    monkeypatch.setattr(delivery, "over_intervals", over_intervals_spy)
    job = delivery.DeliveryReconciler(spark, str(tmp_path))
    store(
        job,
        0,
        [make_message(n, n) for n in range(100)],
        [*map(sample, range(90)), sample(7, landed=1000)],
    )
    assert collect_sorted(job.matches.read(), "msg_offset", "match_count") == [
        (n, int(n < 90)) for n in range(100)
    ]
    assert plans[0].count("FileScan") == 1
    assert range_joined_offsets == [(7,)]


@pytest.mark.parametrize("tolerance", [600, 1800])
def test_matches_agree_with_brute_force_across_periods_and_batches(
    spark, tmp_path, tolerance
):
    rng = random.Random(5)

    def generate_event():
        arrival_ts = ts_at(600 * rng.randrange(14)) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
        return (
            rng.choice([None, "", "a"]),
            rng.randrange(30),
            rng.choice([None, *[arrival_ts] * 7]),
        )

    sent, landed = [generate_event() for _ in range(200)], [
        generate_event() for _ in range(200)
    ]
    landed += landed[:60]
    messages = [
        make_message(n, event_seconds, host=host, broker_ts=broker_ts)
        for n, (host, event_seconds, broker_ts) in enumerate(sent)
    ]
    samples = [
        sample(event_seconds, host=host, landed_at=landed_at)
        for host, event_seconds, landed_at in landed
    ]
    job = delivery.DeliveryReconciler(
        spark, str(tmp_path), timedelta(seconds=tolerance)
    )
    store(job, 0, messages[:150] * 2, samples[:100])
    store(job, 1, messages[100:], samples[100:])

    expected = []
    for n, (host, event_seconds, broker_ts) in enumerate(sent):
        landing_times = [
            landed_at
            for *key, landed_at in landed
            if key == [host, event_seconds] and landed_at and broker_ts
        ]
        within_tolerance = [
            landed_at
            for landed_at in landing_times
            if abs(landed_at - broker_ts) <= timedelta(seconds=tolerance)
        ]
        expected.append(
            (
                0,
                n,
                host,
                ts_at(event_seconds),
                len(within_tolerance),
                min(within_tolerance, default=None),
            )
        )
    assert collect_sorted(job.matches.read()) == expected
    assert collect_sorted(job.undelivered.read()) == [
        row[:4] for row in expected if row[4] == 0
    ]
