"""Tests for results that cannot be expressed in SQL, checked against brute force or their error bounds."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fleetgauge.analytics import gauges, segments, sketches
from fleetgauge.analytics.pools import find_load_sharing_groups
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.plans import diagnosis, reports
from fleetgauge.schemas import CPU, METRICS
from fleetgauge.sources.tables import load
from tests.support import assert_matches_sql, make_df, sample, write_tables


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    pdf = df.toArrow().to_pandas()
    return pdf.fillna({"host": "(unnamed)"})


@pytest.fixture
def samples(spark, data_dir):
    return to_pandas(filter_valid_times(load(spark, data_dir, "raw_metrics")))


@pytest.fixture
def points(samples):
    return samples.groupby(["host", "ts"])[list(METRICS)].max()


def reference_ewma(loads, half_life_s):
    smoothed, last_host, last_ts = [], object(), None
    for (host, ts), value in loads.items():
        weight = (
            0.5 ** ((ts - last_ts).total_seconds() / half_life_s)
            if host == last_host
            else 0
        )
        smoothed.append(
            weight * (smoothed[-1] if smoothed else 0) + (1 - weight) * value
        )
        last_host, last_ts = host, ts
    return smoothed


@pytest.mark.parametrize("half_life_s", [300, 20])
def test_cpu_ewma_matches_reference_recurrence(spark, data_dir, points, half_life_s):
    smoothed = gauges.smoothed_cpu(
        load(spark, data_dir, "raw_metrics"), timedelta(seconds=half_life_s)
    )
    actual = to_pandas(smoothed).set_index(["host", "ts"]).sort_index()
    pd.testing.assert_series_equal(actual[CPU], points[CPU].dropna())
    np.testing.assert_allclose(
        actual["smoothed_cpu"],
        reference_ewma(actual[CPU], half_life_s),
        rtol=0,
        atol=1e-9,
    )


def test_compression_reconstructs_every_point_within_tolerance(
    spark, data_dir, points, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    compressed = (
        to_pandas(reports.series_compression(spark, data_dir))
        .set_index(["host", "ts"])
        .sort_index()["ram_used_gb"]
    )
    original = points["ram_used_gb"].dropna()
    assert compressed.index.is_unique
    pd.testing.assert_series_equal(compressed, original[compressed.index])
    for host in original.index.unique("host"):
        series, knots = original[host], compressed[host]
        assert list(knots.index[[0, -1]]) == list(series.index[[0, -1]])
        assert (
            np.abs(np.interp(series.index.asi8, knots.index.asi8, knots) - series).max()
            <= 0.25 + 1e-9
        )


def test_compression_reduces_point_count(spark, fleet_dir):
    samples = filter_valid_times(load(spark, fleet_dir, "raw_metrics")).dropna(
        subset="ram_used_gb"
    )
    assert (
        segments.compress(samples).count()
        <= 0.35 * samples.select("host", "ts").distinct().count()
    )
    ramp = make_df(
        spark, "raw_metrics", [sample(n * n, ram_used_gb=n * n / 4) for n in range(100)]
    )
    assert segments.compress(ramp).count() == 2


def split_exhaustively(series):
    def compute_sse(values):
        return ((values - values.mean()) ** 2).sum()

    values = series.to_numpy()
    splits = range(6, len(values) - 5)
    gains = {
        split: round(
            compute_sse(values)
            - compute_sse(values[:split])
            - compute_sse(values[split:]),
            4,
        )
        for split in splits
    }
    if max(gains.values(), default=0) <= 5000:
        return [
            (
                *series.index[0],
                series.index[-1][1],
                len(series),
                pytest.approx(series.mean()),
            )
        ]
    split = max(gains, key=gains.get)
    return split_exhaustively(series.iloc[:split]) + split_exhaustively(
        series.iloc[split:]
    )


def test_change_points_match_exhaustive_search(spark, data_dir, samples):
    means = (
        samples.groupby(["host", samples["ts"].dt.floor("10min")])[CPU].mean().dropna()
    )
    expected = [
        segment
        for _, series in means.groupby("host")
        for segment in split_exhaustively(series)
    ]
    actual = to_pandas(diagnosis.cpu_change_points(spark, data_dir)).sort_values(
        ["host", "first_slot"]
    )
    assert list(actual.itertuples(index=False, name=None)) == expected


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir, points):
    valid_points = points[(points["ram_total_gb"] > 0) & (points["disk_total_gb"] > 0)]
    usage_percents = [
        100 * valid_points[f"{name}_used_gb"] / valid_points[f"{name}_total_gb"]
        for name in ("ram", "disk")
    ]
    expected = []
    for _, vectors in (
        pd.concat([valid_points[CPU], *usage_percents], axis=1).dropna().groupby("host")
    ):
        if len(vectors) >= 30:
            centred = vectors - vectors.mean()
            precision = np.linalg.inv(np.cov(vectors.T, bias=True) + np.eye(3))
            expected.append((centred.to_numpy() @ precision * centred).sum(axis=1))
    actual = (
        to_pandas(diagnosis.sample_anomaly_scores(spark, data_dir))
        .set_index(["host", "ts"])
        .sort_index()
    )
    pd.testing.assert_series_equal(
        actual["anomaly_score"],
        pd.concat(expected),
        check_names=False,
        rtol=1e-9,
        atol=1e-9,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, samples):
    values = (
        samples.assign(day=samples["ts"].dt.date)
        .melt("day", list(sketches.QUANTILE_METRICS))
        .dropna()
    )
    groups = dict(list(values.groupby(["day", "variable"])["value"]))
    rows = reports.approx_gauge_quantiles(spark, data_dir).collect()
    assert sorted((row.sample_date, row.metric_name) for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row.sample_date, row.metric_name]
        assert row.value_count == len(group)
        assert group.min() <= row.p50 <= row.p95 <= row.p99 <= group.max()
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (group < estimate).sum() <= (quantile + 0.002) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.002) * len(group) - 1


def test_approx_host_counts_are_within_tolerance(spark, data_dir, samples):
    hours = samples["ts"].dt.floor("h")
    rows = to_pandas(reports.approx_active_hosts(spark, data_dir))
    assert (
        dict(zip(rows["hour_start"], rows["row_count"]))
        == hours.value_counts().to_dict()
    )
    for row in rows.itertuples():
        for estimate, lookback_hours in (
            (row.hosts_in_hour, 0),
            (row.hosts_in_day, 23),
        ):
            exact = samples["host"][
                hours.between(
                    row.hour_start - timedelta(hours=lookback_hours), row.hour_start
                )
            ].nunique()
            assert estimate >= 1
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_host_sketches_stay_small_for_a_large_fleet(spark):
    fleet = spark.range(300_000).selectExpr(
        "string(id) AS host", "concat('2024-03-31T0', id % 3, ':30:00') AS ts_text"
    )
    hourly = sketches.build_hourly_host_sketches(fleet)
    assert all(len(row.hosts) < 20_000 for row in hourly.collect())
    latest_row = max(sketches.estimate_active_hosts(hourly.union(hourly)).collect())
    assert (latest_row.hosts_in_hour, latest_row.hosts_in_day) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )


@pytest.mark.parametrize("block_hosts", [3, 1000])
def test_correlated_hosts_are_grouped_transitively_across_blocks(
    spark, tmp_path, block_hosts
):
    rng = random.Random(7)
    signal = [rng.uniform(0, 100) for _ in range(400)]
    names = rng.sample([f"host-{n}" for n in range(30)], 30)
    # Each host overlaps only its neighbours, by 12 slots. Hosts 19 and 20 share just 11, which breaks the chain.
    spans = {
        name: range(12 * n + (n >= 20), 12 * n + (n >= 20) + 24)
        for n, name in enumerate(names)
    }
    loads = {
        name: {slot: signal[slot] for slot in span} for name, span in spans.items()
    }
    loads["flat"] = dict.fromkeys(range(400), 0.1)
    loads["flat where shared"] = {**dict.fromkeys(range(400), 33.3), 500: 90.0}
    loads["opposite"] = {slot: 100 - value for slot, value in enumerate(signal)}
    data_dir = write_tables(
        tmp_path,
        raw_metrics=[
            sample(300 * s, host=name, cpu_load_percent=v)
            for name in loads
            for s, v in loads[name].items()
        ],
        samplers=[{"host": name, "service_name": "shop"} for name in loads],
    )
    tables = [load(spark, data_dir, name) for name in ("raw_metrics", "samplers")]
    groups = find_load_sharing_groups(*tables, block_hosts=block_hosts)
    assert {row.group_size for row in groups.collect()} == {1, 10, 20}
    assert_matches_sql(groups, "correlated_host_groups", data_dir)
