"""Test that revised-run detection is exact and replays only the samples that can affect those runs."""

import random
from datetime import timedelta
from statistics import mean

import pytest

from fleetgauge.analytics import replay
from tests.support import ts_at, make_df, sample, collect_sorted

MIDNIGHT = 22 * 3600


def test_replays_only_runs_that_may_have_missed_late_rows(spark, monkeypatch):
    replayed_counts = []
    original_window_parts = replay._window_parts

    def spy_window_parts(samples_df, runs_df, *args):
        replayed_counts.append((samples_df.count(), runs_df.count()))
        return original_window_parts(samples_df, runs_df, *args)

    monkeypatch.setattr(replay, "_window_parts", spy_window_parts)
    rows = [
        *[sample(60 * n, 1.0, 1.0) for n in range(600)],
        sample(3590, 12.0, 1.0, landed=4000),
    ]
    runs = [(n, "a", ts_at(3600 * n)) for n in range(10)]
    revised_df = replay.find_revised_runs(
        make_df(spark, "raw_metrics", rows), make_df(spark, "job_runs", runs)
    )
    assert collect_sorted(revised_df) == [(1, "a", ts_at(3600), 10, 1.0, 11, 2.0)]
    assert replayed_counts == [(11, 1)]


@pytest.mark.parametrize(
    ("length", "ordered_rows"), [(600, 10_000), (600, 150), (100_000, 10_000)]
)
def test_revisions_match_brute_force_across_days(
    spark, monkeypatch, length, ordered_rows
):
    monkeypatch.setattr(replay, "_ORDERED_ROWS", ordered_rows)
    rng = random.Random(7)

    def draw_host_and_time():
        return rng.choice([None, "", "a", "a"]), MIDNIGHT + 60 * rng.randrange(
            -150, 150
        )

    lags = [0] * 20 + [-300, 60, 600, 660, 5000, 200_000]
    rows = [
        (*draw_host_and_time(), rng.choice(lags), rng.choice([None, 1.0, 2.0, 7.0]))
        for _ in range(500)
    ]
    rows = [
        (host, arrival_time - lag, arrival_time, ratio)
        for host, arrival_time, lag, ratio in [*rows, *rows[:50]]
    ]
    runs = [
        *[draw_host_and_time() for _ in range(150)],
        ("a", 0),
        ("unknown", MIDNIGHT),
    ]

    def summarise(window_rows):
        ratios = [ratio for *_, ratio in window_rows if ratio is not None]
        return len(window_rows), pytest.approx(mean(ratios)) if ratios else None

    expected = []
    for run_id, (host, start_time) in enumerate(runs):
        host_rows = [row[1:] for row in rows if row[0] == host]
        anchor = max(
            (
                event_time
                for event_time, arrival_time, _ in host_rows
                if arrival_time <= start_time
            ),
            default=float("-inf"),
        )
        window_rows = [row for row in host_rows if anchor - length < row[0] <= anchor]
        visible_rows = [row for row in window_rows if row[1] <= start_time]
        if len(visible_rows) < len(window_rows):
            expected.append(
                (
                    run_id,
                    host,
                    ts_at(anchor),
                    *summarise(visible_rows),
                    *summarise(window_rows),
                )
            )

    samples = [
        sample(event_time, ratio, 1.0, host, arrival_time)
        for host, event_time, arrival_time, ratio in rows
    ]
    revised_df = replay.find_revised_runs(
        make_df(
            spark, "raw_metrics", [*samples, sample(MIDNIGHT, ts_text=None)]
        ).coalesce(1),
        make_df(
            spark,
            "job_runs",
            [(n, host, ts_at(start_time)) for n, (host, start_time) in enumerate(runs)],
        ).coalesce(1),
        timedelta(seconds=length),
    )
    assert expected and collect_sorted(revised_df) == expected


def test_null_arrival_time_only_advances_anchor_and_duplicate_run_doubles_counts(spark):
    rows = [
        sample(0),
        sample(90_000, landed_at=None),
        sample(89_900, landed=20),
        sample(89_950, landed=40),
    ]
    runs = [
        (1, "a", ts_at(30)),
        (1, "a", ts_at(30)),
        (2, "a", None),
        (3, "a", ts_at(10)),
    ]
    revised_df = replay.find_revised_runs(
        make_df(spark, "raw_metrics", rows), make_df(spark, "job_runs", runs)
    )
    assert collect_sorted(revised_df) == [(1, "a", ts_at(90_000), 2, None, 4, None)]
