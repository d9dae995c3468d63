"""The table jobs when they are run again, stopped halfway or given late rows."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import history, quality
from fleetgauge.jobs.loading import HourlyRatios, iter_daily_loads
from fleetgauge.jobs.retention import RetainedSamples
from fleetgauge.plans.diagnosis import threshold_alerts
from fleetgauge.schemas import METRICS
from fleetgauge.sources.tables import load
from tests.support import (
    assert_matches_sql,
    make_df,
    make_record,
    sample,
    collect_sorted,
)


def test_clean_and_quarantined_rows_add_up_to_input(
    spark, awkward_dir, tmp_path, capsys
):
    samples = load(spark, awkward_dir, "raw_metrics")
    quarantine_df = quality.validate_samples(
        samples, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/clean").unionByName(
            quarantine_df.drop("reasons")
        )
    ) == collect_sorted(samples)
    stdout = capsys.readouterr().out
    reasons = [
        name for row in quarantine_df.collect() for name in row.reasons.split(",")
    ]
    for name in quality.RULES:
        assert name in reasons
        assert f"{name}={reasons.count(name)}" in stdout


def test_quarantined_messages_preserve_raw_bytes(spark, tmp_path):
    # The payload is synthetic and is not valid UTF-8.
    messages = make_df(
        spark,
        "metric_messages",
        [
            make_record(1, b"\xc3(\xff"),
            make_record(1, b"\xc3(\xff"),
            make_record(2, "{}"),
        ],
    )
    quarantine_df = quality.quarantine_messages(messages, str(tmp_path))
    assert collect_sorted(quarantine_df, "msg_offset", "msg_value") == [
        (1, b"\xc3(\xff")
    ]


def test_deduplicating_doubled_input_changes_only_copy_count(
    spark, awkward_dir, tmp_path
):
    samples = load(spark, awkward_dir, "raw_metrics")
    deduped_df = history.deduplicate(samples, str(tmp_path))
    doubled_deduped_df = history.deduplicate(samples.union(samples), str(tmp_path))
    assert collect_sorted(doubled_deduped_df) == collect_sorted(
        deduped_df.withColumn("copy_count", F.col("copy_count") * 2)
    )
    invalid_ts_count = spark.read.parquet(f"{tmp_path}/untimed/full-0").count()
    assert (
        deduped_df.agg(F.sum("copy_count")).first()[0] + invalid_ts_count
        == samples.count()
    )


def test_merging_replayed_messages_is_idempotent(spark, awkward_dir, tmp_path):
    messages = load(spark, awkward_dir, "metric_messages")
    history.SampleHistory(spark, str(tmp_path)).rebuild(
        load(spark, awkward_dir, "raw_metrics")
    )
    first_merge_df, second_merge_df = (
        history.SampleHistory(spark, str(tmp_path)).merge(messages) for _ in range(2)
    )
    assert collect_sorted(first_merge_df.select("outcome").distinct()) == [
        ("inserted",),
        ("unchanged",),
        ("updated",),
    ]
    assert collect_sorted(second_merge_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]
    assert collect_sorted(second_merge_df, "host", "ts", *METRICS) == collect_sorted(
        first_merge_df, "host", "ts", *METRICS
    )


def test_consolidation_reports_row_counts_per_source(spark, tmp_path, capsys):
    rows_by_source = {
        "new": [sample(0), sample(0), sample(1, ts_text="x")],
        "old": [sample(0, 5.0), sample(2, 6.0)],
        "none": [],
    }
    consolidated_df = history.consolidate(
        {
            name: make_df(spark, "raw_metrics", rows)
            for name, rows in rows_by_source.items()
        },
        str(tmp_path),
    )
    assert collect_sorted(
        consolidated_df, "best_source", "net_in_total_mb", "source_count"
    ) == [("new", None, 2), ("old", 6.0, 1)]
    assert capsys.readouterr().out.splitlines() == [
        "Source new: 2 accepted, 1 ignored",
        "Source old: 2 accepted, 0 ignored",
        "Source none: 0 accepted, 0 ignored",
    ]


def test_hourly_ratios_resume_from_first_incomplete_load(spark, awkward_dir, tmp_path):
    samples = load(spark, awkward_dir, "raw_metrics")
    (first_day, first_load_df), (second_day, second_load_df), *_ = iter_daily_loads(
        samples
    )
    ratios = HourlyRatios(spark, str(tmp_path))
    ratios.apply(first_day, first_load_df)
    with pytest.raises(Exception, match="stopped halfway"):
        ratios.apply(
            second_day,
            second_load_df.withColumn(
                "host", F.raise_error("stopped halfway").cast("string")
            ),
        )

    resumed = HourlyRatios(spark, str(tmp_path))
    assert resumed.last_finished_load() == first_day
    resumed.catch_up(
        first_load_df.union(second_load_df.limit(1)), complete_through=first_day
    )
    resumed.catch_up(samples, date.max)
    resumed.catch_up(samples, date.max)
    resumed.apply(second_day, second_load_df)
    with pytest.raises(ValueError, match="older"):
        resumed.apply(date(2024, 1, 1), second_load_df)
    assert resumed.last_finished_load() == date(2024, 4, 1)
    assert_matches_sql(resumed.read(), "hourly_ratio_upsert", awkward_dir)


def test_retention_merges_late_rows_and_recovers_from_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    samples = load(spark, awkward_dir, "raw_metrics")
    in_first_load = F.hash(*samples.columns) % 2 == 0
    retained = RetainedSamples(spark, str(tmp_path))
    retained.add(samples.filter(in_first_load))
    retained.downsample()
    retained.add(samples.filter(~in_first_load))

    def simulate_crash(version, rows):
        raise InterruptedError

    monkeypatch.setattr(retained.hours, "append", simulate_crash)
    with pytest.raises(InterruptedError):
        retained.downsample()

    resumed = RetainedSamples(spark, str(tmp_path))
    resumed.downsample()
    resumed.downsample()
    assert_matches_sql(resumed.read(), "retention_downsample", awkward_dir)
    assert (
        resumed.read().agg(F.sum("row_count")).first()[0] + resumed.untimed().count()
        == samples.count()
    )


def test_retention_expires_old_partitions_without_rewriting_files(
    spark, fleet_dir, tmp_path
):
    def get_file_sizes():
        return {path: path.stat().st_size for path in tmp_path.rglob("*.parquet")}

    retained = RetainedSamples(spark, str(tmp_path))
    retained.add(load(spark, fleet_dir, "raw_metrics"))
    initial_sizes = get_file_sizes()
    retained.downsample()
    downsampled_sizes = get_file_sizes()
    retained.downsample()
    assert get_file_sizes() == downsampled_sizes and all(
        tmp_path / "hours" in path.parents
        for path in downsampled_sizes.keys() - initial_sizes.keys()
    )
    for folder in retained.superseded():
        shutil.rmtree(folder)
    assert sum(get_file_sizes().values()) < sum(initial_sizes.values())
    assert_matches_sql(
        RetainedSamples(spark, str(tmp_path)).read(), "retention_downsample", fleet_dir
    )


def test_rules_with_unknown_metrics_are_reported(spark, awkward_dir, capsys):
    threshold_alerts(spark, awkward_dir)
    assert (
        capsys.readouterr().out
        == "Rule 6 is skipped: there is no metric 'CPU_LOAD_PERCENT'\n"
    )
