"""Test the generic operators against brute-force references at several slice widths."""

import math
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetgauge.analytics.ratio import compute_ratio_history
from fleetgauge.functions.times import MINUTE, SECOND, from_micros
from fleetgauge.operators import joins, ordered
from fleetgauge.operators.components import _large_star, connected_components
from fleetgauge.operators.intervals import (
    BLOCK_KEYS,
    explode_point_to_blocks,
    explode_range_to_blocks,
    over_intervals,
)
from fleetgauge.operators.measures import highest, lowest, tally, total
from fleetgauge.operators.ordered import (
    SLICE_SETTING,
    aggregate_runs,
    get_slice_width,
    with_global_row_number,
    with_previous,
    with_running_aggregates,
)
from fleetgauge.operators.quantiles import median, nearest_rank, rank_values
from fleetgauge.operators.sliding import with_trailing_aggregates
from tests.support import make_df, collect_sorted

SERIES_SCHEMA = "host STRING, us BIGINT, value BIGINT"
HOSTS = (None, "", "a")


@pytest.fixture(params=[1, 45, 600, "some crowded"])
def any_slices(request, configure, monkeypatch):
    if request.param == "some crowded":
        configure(SLICE_SETTING, 60)
        configure(ordered.BURST_SETTING, True)
        monkeypatch.setattr(ordered, "_ALWAYS_CROWDED_ROWS", 3)
    else:
        configure(SLICE_SETTING, request.param)


@pytest.fixture(scope="module")
def rows():
    """Generate dense periods and long gaps on both sides of the epoch, with many timestamps exactly on a boundary."""
    rng = random.Random(3)

    def draw_timestamp():
        return (
            rng.choice([-600, 0, 90_000]) + 15 * rng.randrange(90)
        ) * SECOND + rng.choice([0, 0, 1, -1])

    return [
        (host, us, rng.choice([None, *range(-5, 9)]))
        for host in HOSTS
        for us in {draw_timestamp() for _ in range(200)}
    ]


def make_measures():
    return {
        "n": tally(),
        "sum": total("value"),
        "low": lowest("value"),
        "high": highest("value"),
    }


def brute_force(rows, host, start, end):
    window_values = [
        value for key, us, value in rows if key == host and start <= us < end
    ]
    non_null = [value for value in window_values if value is not None]
    return (
        len(window_values) or None,
        *((sum(non_null), min(non_null), max(non_null)) if non_null else (None,) * 3),
    )


def index_by_host_and_time(df, *columns):
    records = df.collect()
    values_by_key = {
        (row.host, row.us): tuple(row[name] for name in columns) for row in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_previous_row_matches_brute_force(spark, rows, any_slices):
    expected = {
        (host, us): max(
            ((t, v) for key, t, v in rows if key == host and t < us),
            default=(None, None),
        )
        for host, us, _ in rows
    }
    lagged_df = with_previous(make_df(spark, SERIES_SCHEMA, rows), ["host"], ["value"])
    assert index_by_host_and_time(lagged_df, "prev_us", "prev_value") == expected


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_brute_force(spark, rows, any_slices, include_current):
    running_df = with_running_aggregates(
        make_df(spark, SERIES_SCHEMA, rows),
        ["host"],
        make_measures(),
        include_current=include_current,
    )
    expected = {
        (host, us): brute_force(rows, host, -math.inf, us + include_current)
        for host, us, _ in rows
    }
    assert index_by_host_and_time(running_df, *make_measures()) == expected


def test_runs_span_slice_boundaries(spark, rows, any_slices):
    expected = []
    for host in HOSTS:
        series = sorted((us, value) for key, us, value in rows if key == host)
        drop_times = [
            us
            for (_, a), (us, b) in pairwise(series)
            if None not in (a, b) and b < a - 6
        ]
        for start, next_start in pairwise([series[0][0], *drop_times, None]):
            end = math.inf if next_start is None else next_start
            expected.append(
                (host, start, next_start, *brute_force(rows, host, start, end))
            )
    runs_df = aggregate_runs(
        make_df(spark, SERIES_SCHEMA, rows),
        ["host"],
        ["value"],
        F.expr("value < prev_value - 6"),
        make_measures(),
    )
    assert collect_sorted(runs_df) == expected


@pytest.mark.parametrize("include_current", [True, False])
def test_trailing_aggregates_match_brute_force(
    spark, rows, any_slices, include_current
):
    window_us = 3 * MINUTE
    trailing_df = with_trailing_aggregates(
        make_df(spark, SERIES_SCHEMA, rows),
        ["host"],
        window_us,
        make_measures(),
        include_current,
    )
    expected = {
        (host, us): brute_force(
            rows, host, us + include_current - window_us, us + include_current
        )
        for host, us, _ in rows
    }
    assert index_by_host_and_time(trailing_df, *make_measures()) == expected


def test_large_value_causes_no_precision_loss_in_later_windows(spark):
    series_df = make_df(
        spark,
        "us BIGINT, value DOUBLE",
        [(0, 1e18), (30 * SECOND, 0.25), (70 * SECOND, 0.5)],
    )
    assert collect_sorted(
        with_trailing_aggregates(series_df, [], MINUTE, {"sum": total("value")}),
        "us",
        "sum",
    )[-1] == (70 * SECOND, 0.75)


def test_overlapping_interval_aggregates_match_brute_force(spark, rows, any_slices):
    rng = random.Random(4)
    bounds = [us for _, us, _ in rows] + [-(2**62), 2**62]
    intervals = [
        (n, rng.choice([*HOSTS, "unknown"]), rng.choice(bounds), rng.choice(bounds))
        for n in range(400)
    ]
    intervals_df = make_df(
        spark, "id BIGINT, host STRING, from_us BIGINT, to_us BIGINT", intervals
    )
    result_df = over_intervals(
        make_df(spark, SERIES_SCHEMA, rows * 2), intervals_df, ["host"], make_measures()
    )
    assert collect_sorted(result_df, "id", *make_measures()) == [
        (n, *brute_force(rows * 2, *interval)) for n, *interval in intervals
    ]


def test_range_blocks_cover_each_position_exactly_once(spark):
    ranges = [(start, end) for start in range(1, 35) for end in range(1, 36)]
    blocks_df = explode_range_to_blocks(
        make_df(spark, "lo BIGINT, hi BIGINT", ranges), "lo", "hi"
    )
    joined_df = blocks_df.join(
        explode_point_to_blocks(spark.range(1, 40), "id"), list(BLOCK_KEYS)
    )
    assert collect_sorted(joined_df, "lo", "hi", "id") == [
        (start, end, p) for start, end in ranges for p in range(start, end)
    ]
    assert (
        explode_range_to_blocks(
            make_df(spark, "lo BIGINT, hi BIGINT", [(1, 2**40 - 1)]), "lo", "hi"
        ).count()
        <= 80
    )


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_exact_quantiles(spark, rows, width):
    rows = [*rows, ("single", 0, 7), ("pair", 0, 1), ("pair", 0, 2), ("none", 0, None)]
    values_by_host = defaultdict(list)
    for host, _, value in rows:
        if value is not None:
            values_by_host[host].append(value)
    ranked_df = rank_values(
        make_df(spark, SERIES_SCHEMA, rows),
        ["host"],
        "value",
        F.floor(F.col("value") / width),
    )
    quantiles_df = ranked_df.groupBy("host").agg(
        median("value"), *[nearest_rank("value", p) for p in (1, 50, 95, 100)]
    )
    assert {host: quantiles for host, *quantiles in quantiles_df.collect()} == {
        host: [
            statistics.median(values),
            *[sorted(values)[-(-p * len(values) // 100) - 1] for p in (1, 50, 95, 100)],
        ]
        for host, values in values_by_host.items()
    }


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"{letter}{n}" for n in range(100) for letter in "zZ～\U0001f5a5"]
    numbered_df = with_global_row_number(
        make_df(spark, "name STRING", [(name,) for name in names]), "name", "position"
    )
    assert collect_sorted(numbered_df, "position", "name") == list(
        enumerate(sorted(names), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, rows, configure, how
):
    series_df = make_df(spark, SERIES_SCHEMA, [*rows, *rows, ("light", 0, 0)])
    labels = {None: "unnamed", "a": "first", "light": "small", "idle": "unused"}
    lookup_df = make_df(spark, "host STRING, label STRING", labels.items())
    expected = [
        (*row, labels.get(row[0]))
        for row in collect_sorted(series_df)
        if how == "left" or row[0] in labels
    ]
    assert joins.fits_broadcast(lookup_df)
    assert collect_sorted(joins.lookup(series_df, lookup_df, ["host"], how)) == expected

    configure(joins.BROADCAST_SETTING, 100)
    configure(joins.ROWS_PER_SALT_SETTING, 50)
    assert not joins.fits_broadcast(lookup_df)
    assert collect_sorted(joins.lookup(series_df, lookup_df, ["host"], how)) == expected
    if how == "left":
        assert (
            collect_sorted(joins.stream_lookup(series_df, lookup_df, ["host"]))
            == expected
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.ROWS_PER_SALT_SETTING, 100)
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id = 0, 'idle', 'busy') AS host"
    )
    joined_df = joins.salted_join(
        skewed_df, make_df(spark, "host STRING", [("busy",), ("idle",)]), ["host"]
    )
    assert joined_df.count() == 6400
    assert largest_task_share(joined_df) < 0.25


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(5).sample(range(300), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node > min(component)
    ]
    assert collect_sorted(components_df) == sorted(expected)


def test_large_component_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.ROWS_PER_SALT_SETTING, 100)
    result_df = _large_star(
        spark.range(1, 6401, numPartitions=64).selectExpr(
            "id AS node", "least(id - 1, 1) AS root"
        )
    )
    assert result_df.filter("root = 0").count() == 6400
    assert largest_task_share(result_df) < 0.25


def test_slice_width_decreases_with_more_shuffle_partitions(spark, configure):
    assert get_slice_width(spark) == 10 * MINUTE
    configure("spark.sql.shuffle.partitions", 20_000)
    assert get_slice_width(spark) == MINUTE


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(df, ["host"]),
        lambda df: with_running_aggregates(df, ["host"], {"n": tally()}),
        lambda df: with_trailing_aggregates(df, ["host"], 60 * MINUTE, {"n": tally()}),
    ],
    ids=["previous", "running", "trailing"],
)
def test_skewed_key_is_distributed_across_partitions(spark, configure, operator):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series_df = spark.range(86_400).selectExpr(
        "if(id = 0, 'idle', 'busy') AS host", f"id * {SECOND} AS us"
    )
    assert largest_task_share(operator(series_df)) < 0.25


def test_one_minute_burst_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counter_columns = [
        F.lit(6.0).alias("net_in_total_mb"),
        F.lit(3.0).alias("net_out_total_mb"),
    ]
    history_df = compute_ratio_history(
        spark.range(60_000).select(
            from_micros(F.col("id") * 1000).alias("ts"), *counter_columns
        )
    )
    assert largest_task_share(history_df) < 0.3
    assert collect_sorted(history_df, "points_count", "avg_ratio_in_out") == [
        (n + 1, 2.0) for n in range(60_000)
    ]


def test_burst_setting_distributes_single_host_burst_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(ordered.BURST_SETTING, True)
    series_df = spark.range(60_000).selectExpr(
        "if(id = 0, 'idle', 'busy') AS host", "id * 1000 AS us"
    )
    assert largest_task_share(with_previous(series_df, ["host"])) < 0.3
