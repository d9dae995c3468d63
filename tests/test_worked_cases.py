"""Tests for reports against hand-computed results, plus plan console output and partition pruning."""

import pytest

from fleetgauge.analytics.ratio import compute_trailing_ratio
from fleetgauge.cli import discover_plans
from fleetgauge.jobs.clocks import repair_clocks
from fleetgauge.jobs.loading import append_load
from fleetgauge.operators.joins import BROADCAST_SETTING
from fleetgauge.sources import warehouse
from tests.support import (
    ts_at,
    make_df,
    make_record,
    sample,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_plans()[name](
        spark, write_tables(tmp_path, **tables)
    )


def loads(*points):
    return [sample(seconds, cpu_load_percent=cpu) for seconds, cpu in points]


def test_alert_fires_after_threshold_is_strictly_exceeded_for_hold_duration(run):
    rule = {
        "rule_id": 1,
        "metric_name": "cpu_load_percent",
        "fires_above": True,
        "threshold": 90.0,
        "hold_s": 60,
    }
    rows = loads((0, 90.0), (10, 91.0), (70, 99.0), (80, 92.0), (681, 95.0))
    assert collect_sorted(
        run("threshold_alerts", raw_metrics=rows, alert_rules=[rule])
    ) == [(1, "a", ts_at(10), ts_at(80), ts_at(70), 3, 99.0)]


def test_backtest_detects_incidents_containing_alerting_sample(run):
    rules = [
        (1, None, "cpu_load_percent", True, 90.0, 60),
        (2, "db", "cpu_load_percent", True, 0.0, 0),
    ]
    rules += [(3, "web", "fan_speed", True, 0.0, 0)]
    rows = loads(
        (0, 95.0), (60, 95.0), (120, 95.0), (180, 5.0), (240, 95.0), (300, 95.0)
    )
    detected = [
        (ts_at(60), ts_at(61)),
        (ts_at(90), ts_at(130)),
        (ts_at(90), ts_at(130)),
    ]
    missed = [(ts_at(0), ts_at(60)), (ts_at(70), ts_at(80)), (ts_at(301), None)]
    incidents = [
        (n, "a", *interval, None)
        for n, interval in enumerate([*detected, *missed, (ts_at(300), ts_at(300))])
    ]
    tables = {
        "alert_rules": rules,
        "incidents": incidents,
        "samplers": [{"host": "a", "host_role": "web"}],
    }
    assert collect_sorted(run("alert_rule_backtest", raw_metrics=rows, **tables)) == [
        (1, 2, 1, 6, 3, 20.0),
        (2, 0, 0, 0, 0, None),
        (3, 0, 0, 6, 0, None),
    ]


@pytest.mark.parametrize(("ahead", "broadcast_bytes"), [(0, 2**20), (7200, 0)])
def test_corrected_timestamps_are_independent_of_clock_skew(
    spark, configure, tmp_path, ahead, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    event_and_arrival_times = [
        (0, 2),
        (0, 900),
        (10, 13),
        (1000, 402),
        (2000, 1401),
        (20, 86_422),
        (30, 86_433),
        (30, 90_000),
    ]
    rows = [
        sample(event_s + ahead, float(n), landed=arrival_s)
        for n, (event_s, arrival_s) in enumerate(event_and_arrival_times)
    ]
    samples = make_df(spark, "raw_metrics", [*rows, sample(50, 8.0, ts_text="soon")])
    actual = collect_sorted(
        repair_clocks(samples, f"{tmp_path}/out"),
        "net_in_total_mb",
        "corrected_ts",
        "repair_kind",
    )
    assert [row[1] for row in actual] == [
        ts_at(s) for s in (2, 2, 12, 1002, 1401, 22, 86_433, 86_433, 50)
    ]
    assert [row[2] for row in actual] == [
        *["shifted"] * 4,
        "implausible",
        "shifted",
        *["implausible"] * 2,
        "no_time",
    ]


def test_traffic_is_prorated_across_hours_and_handles_counter_reset(run):
    rows = [
        sample(3300, 100.0, 10.0),
        sample(3900, 700.0, 70.0),
        sample(4200, 30.0, 90.0),
    ]
    expected = [
        ("a", ts_at(0), 300.0, 300.0, 30.0),
        ("a", ts_at(3600), 600.0, 330.0, 120.0),
    ]
    assert collect_sorted(run("hourly_traffic", raw_metrics=rows)) == expected
    assert collect_sorted(run("bandwidth_p95", raw_metrics=rows)) == [
        (None, 2, 2.0, 0.3)
    ]


def test_cpu_load_is_carried_forward_at_most_ten_minutes(run):
    result_df = run(
        "time_weighted_cpu", raw_metrics=loads((0, 80.0), (200, 100.0), (5000, 1.0))
    )
    assert collect_sorted(result_df, "covered_s", "busy_s", "avg_cpu") == [
        (800.0, 600.0, 95.0)
    ]


def test_run_replay_uses_point_in_time_data_and_is_revised_by_late_rows(run):
    rows = [
        sample(0, 9.0, 1.0),
        sample(600, 2.0, 1.0),
        sample(300, 4.0, 1.0, landed=601),
    ]
    tables = {
        "raw_metrics": rows,
        "job_runs": [{"run_id": 1, "host": "a", "run_at": ts_at(600)}],
    }
    assert collect_sorted(run("net_ratio_run_replay", **tables)) == [
        (1, "a", ts_at(600), ts_at(600), ts_at(600), 1, 2.0)
    ]
    assert collect_sorted(run("late_data_revisions", **tables)) == [
        (1, "a", ts_at(600), 1, 2.0, 2, 3.0)
    ]


def test_incident_interval_includes_start_and_excludes_end(run):
    rows = loads((-3601, 1.0), (-3600, 10.0), (0, 50.0), (59, 70.0), (60, 99.0))
    result_df = run(
        "incident_impact",
        raw_metrics=rows,
        incidents=[(1, "a", ts_at(0), ts_at(60), None)],
    )
    assert collect_sorted(
        result_df, "before_count", "during_count", "before_cpu", "during_cpu"
    ) == [(1, 2, 10.0, 60.0)]


def test_offset_audit_reports_duplicates_gaps_and_retries(run):
    records = [
        make_record(3, "x"),
        make_record(3, "x"),
        make_record(4, "y"),
        make_record(8, "x"),
    ]
    assert collect_sorted(run("topic_offset_audit", metric_messages=records)) == [
        ("system-metrics", 0, 3, 8, 3, 1, 1, 3, 1)
    ]


@pytest.mark.parametrize(
    "name", ["console_output", "earliest_samples", "window_preview"]
)
def test_results_are_printed_untruncated(run, capsys, name):
    run(name, raw_metrics=[sample(0.123456, 1.0, 3.0)])
    assert "|2024-03-31 02:00:00.123456|" in capsys.readouterr().out


def test_second_scan_prunes_partitions_to_window_dates(spark, configure, tmp_path):
    configure("spark.sql.maxMetadataStringLength", 1000)
    rows = [sample(-86_400 * days) for days in range(4)] + [
        sample(-86_400 * 9, host="behind")
    ]
    summaries = compute_trailing_ratio(
        append_load(make_df(spark, "raw_metrics", rows), str(tmp_path)), ["host"]
    )
    filters = (
        summaries._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters: [")[1]
        .split("]")[0]
    )
    assert (
        "2024-03-31" in filters
        and "2024-03-22" in filters
        and "2024-03-30" not in filters
    )


def test_export_preserves_byte_order_mark_and_read_rejects_duplicate_lines(
    spark, tmp_path
):
    warehouse.export_samples(
        make_df(spark, "raw_metrics", [sample(0, ts_text="\ufeffx")]).coalesce(1),
        str(tmp_path),
    )
    assert collect_sorted(
        warehouse.read_exported_samples(spark, str(tmp_path)), "host", "ts_text"
    ) == [("a", "\ufeffx")]
    (file,) = tmp_path.glob("load-*/part-*.txt")
    file.write_bytes(file.read_bytes() * 2)
    with pytest.raises(OSError, match="repeated"):
        warehouse.read_exported_samples(spark, str(tmp_path))
