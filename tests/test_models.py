"""Evaluate models on held-out data and check for data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from fleetgauge.functions.times import parse_time, time_literal, to_micros
from fleetgauge.models import clusters, detector, forecasts, roles
from fleetgauge.plans import diagnosis
from fleetgauge.schemas import CPU
from fleetgauge.sources.tables import load
from tests.support import (
    assert_same_rows,
    ts_at,
    make_df,
    sample,
    read_stored_rows,
    collect_sorted,
)

USAGE = {
    "ram_total_gb": 8.0,
    "ram_used_gb": 2.0,
    "disk_total_gb": 10.0,
    "disk_used_gb": 5.0,
}


def test_clusters_are_compact_and_converged(spark, fleet_dir):
    hosts_pdf = diagnosis.host_profile_clusters(spark, fleet_dir).toPandas()
    features = hosts_pdf[["cpu_percent", "ram_percent", "disk_percent"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    assigned_sq_dist = (
        (scaled - scaled.groupby(hosts_pdf["cluster_no"]).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = scaled.groupby(hosts_pdf["cluster_no"]).mean().to_numpy()
    nearest_sq_dist = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(hosts_pdf["cluster_no"]) <= set(range(5))
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.98
    assert assigned_sq_dist.sum() <= 0.4 * (scaled**2).sum().sum()


@pytest.mark.parametrize(
    "loads, classes", [([5.0], 1), ([5.0, 5.0], 1), ([5.0, 5.0, 60.0], 2)]
)
def test_small_fleet_has_one_cluster_per_distinct_profile(spark, loads, classes):
    rows = [
        sample(0, host=str(n), cpu_load_percent=cpu, **USAGE)
        for n, cpu in enumerate(loads)
    ]
    hosts_df = clusters.cluster_hosts(
        make_df(spark, "raw_metrics", [*rows, sample(0, host="no gauges")])
    )
    assert collect_sorted(hosts_df.drop("cluster_no")) == [
        (str(n), cpu, 25.0, 50.0) for n, cpu in enumerate(loads)
    ]
    assert hosts_df.select("cluster_no").distinct().count() == classes


def test_forecast_beats_mean_baseline_without_data_leakage(spark, fleet_dir, tmp_path):
    samples_df = load(spark, fleet_dir, "raw_metrics")
    backtest_df = forecasts.backtest_load_forecast(samples_df, f"{tmp_path}/models")
    backtest_pdf = backtest_df.toArrow().to_pandas().fillna({"host": ""})

    cpu_pdf = (
        samples_df.select("host", CPU, parse_time("ts_text").alias("ts"))
        .toArrow()
        .to_pandas()
        .fillna({"host": ""})
    )
    cpu_pdf = cpu_pdf[cpu_pdf[CPU].between(0, 100)]
    hourly_pdf = (
        cpu_pdf.groupby(["host", cpu_pdf["ts"].dt.floor("h")])[CPU].mean().reset_index()
    )
    test_start = hourly_pdf["ts"].max() - timedelta(hours=23)
    baseline = hourly_pdf[hourly_pdf["ts"] < test_start].groupby("host")[CPU].mean()
    expected = hourly_pdf[
        (hourly_pdf["ts"] >= test_start) & hourly_pdf["host"].isin(baseline.index)
    ]
    np.testing.assert_allclose(
        backtest_pdf.sort_values(["host", "hour_start"])["actual_cpu"], expected[CPU]
    )
    assert backtest_pdf["forecast_cpu"].between(0, 100).all()
    mae = (backtest_pdf["forecast_cpu"] - backtest_pdf["actual_cpu"]).abs().mean()
    assert (
        mae
        < 0.9
        * (backtest_pdf["host"].map(baseline) - backtest_pdf["actual_cpu"]).abs().mean()
    )

    in_test_day = parse_time("ts_text") >= time_literal(test_start.to_pydatetime())
    perturbed_df = samples_df.withColumn(
        CPU, F.when(in_test_day, 100 - F.col(CPU)).otherwise(F.col(CPU))
    )
    perturbed_backtest_df = forecasts.backtest_load_forecast(
        perturbed_df, f"{tmp_path}/other"
    )
    assert_same_rows(
        perturbed_backtest_df.drop("actual_cpu").toArrow(),
        backtest_df.drop("actual_cpu").toArrow(),
    )


def test_detector_meets_auc_threshold_on_latest_day(spark, fleet_dir, capsys):
    scored_pdf = diagnosis.incident_detector(spark, fleet_dir).toPandas()
    in_incident = scored_pdf["in_incident"]
    auc = (
        scored_pdf["risk_score"].rank()[in_incident].mean()
        - (in_incident.sum() + 1) / 2
    ) / (~in_incident).sum()
    assert scored_pdf["risk_score"].between(0, 1).all()
    assert auc >= 0.8
    assert float(capsys.readouterr().out.split()[-1]) == pytest.approx(auc, abs=0.01)


def test_slots_overlapping_any_incident_are_labelled_positive(spark, awkward_dir):
    incidents = read_stored_rows(awkward_dir, "incidents")
    slots = diagnosis.incident_detector(spark, awkward_dir).collect()
    assert {slot.in_incident for slot in slots} == {True, False}
    for slot in slots:
        slot_end = slot.slot_start + timedelta(minutes=10)
        assert slot.in_incident == any(
            max(incident["started_at"], slot.slot_start)
            < min(incident["ended_at"] or slot_end, slot_end)
            for incident in incidents
            if incident["host"] == slot.host
        )


def test_slot_features_ignore_future_samples(spark, awkward_dir):
    samples_df = load(spark, awkward_dir, "raw_metrics")
    cutoff = time_literal(ts_at(3600))
    full_result = collect_sorted(
        detector.build_slot_features(samples_df).where(
            F.col("slot") < to_micros(cutoff)
        )
    )
    truncated_result = collect_sorted(
        detector.build_slot_features(samples_df.where(parse_time("ts_text") < cutoff))
    )
    assert full_result == [
        (host, slot, pytest.approx(features))
        for host, slot, features in truncated_result
    ]


def test_risk_scores_are_zero_without_incidents(spark, awkward_dir, tmp_path):
    samples_df = load(spark, awkward_dir, "raw_metrics")
    scored_df = detector.backtest_detector(
        samples_df, make_df(spark, "incidents", []), f"{tmp_path}/model"
    )
    assert set(collect_sorted(scored_df, "in_incident", "risk_score")) == {(False, 0.0)}


def test_role_classifier_is_fitted_on_training_hosts_only(spark, fleet_dir, tmp_path):
    samples_df = load(spark, fleet_dir, "raw_metrics")
    samplers_df = load(spark, fleet_dir, "samplers")
    predictions_df = roles.predict_roles(samples_df, samplers_df, f"{tmp_path}/model")
    hosts = predictions_df.collect()
    labelled_hosts = sorted(row for row in hosts if row.host_role is not None)
    test_hosts = labelled_hosts[3::4]
    assert test_hosts == sorted(row for row in hosts if row.split_name == "test")
    assert {row.split_name for row in hosts if row.host_role is None} == {"unlabelled"}
    assert {row.predicted_role for row in hosts} <= {
        row.host_role for row in hosts if row.split_name == "train"
    }
    assert np.mean([row.predicted_role == row.host_role for row in test_hosts]) >= 0.75

    reloaded_predictions_df = PipelineModel.load(f"{tmp_path}/model").transform(
        roles.build_host_features(samples_df)
    )
    assert collect_sorted(
        reloaded_predictions_df, "host", "predicted_role"
    ) == collect_sorted(predictions_df, "host", "predicted_role")

    is_test_host = F.col("host").isin([row.host for row in test_hosts])
    relabelled_df = samplers_df.withColumn(
        "host_role", F.when(is_test_host, "unheard of").otherwise(F.col("host_role"))
    )
    refit_predictions_df = roles.predict_roles(
        samples_df, relabelled_df, f"{tmp_path}/other"
    )
    assert collect_sorted(
        refit_predictions_df, "host", "predicted_role"
    ) == collect_sorted(predictions_df, "host", "predicted_role")


@pytest.mark.parametrize("role", ["web", None])
def test_predict_roles_handles_one_or_no_labels(spark, tmp_path, role):
    samples_df = make_df(
        spark, "raw_metrics", [sample(0), sample(0, host=None, cpu_load_percent=5.0)]
    )
    samplers_df = make_df(spark, "samplers", [{"host": "a", "host_role": role}])
    predictions_df = roles.predict_roles(samples_df, samplers_df, f"{tmp_path}/model")
    assert collect_sorted(predictions_df, "host", "predicted_role") == [
        (None, role),
        ("a", role),
    ]


def test_top_ranked_cause_usually_matches_incident_kind(spark, fleet_dir):
    signal_prefixes = {
        "cpu_runaway": "cpu",
        "memory_leak": "ram",
        "disk_fill": "disk",
        "traffic_flood": "net",
    }
    causes_df = diagnosis.incident_cause_ranking(spark, fleet_dir).where(
        "rank_no = 1 AND incident_kind IS NOT NULL"
    )
    hits = [
        row.cause_host == row.host
        and row.signal.startswith(signal_prefixes[row.incident_kind])
        for row in causes_df.collect()
    ]
    assert len(hits) >= 40
    assert np.mean(hits) >= 0.7
