"""Test the main network ratio job: windowing, results, sources and sinks."""

import csv
import uuid

import pytest

from fleetgauge.analytics.ratio import compute_ratio_history, compute_trailing_ratio
from fleetgauge.jobs.loading import append_load
from fleetgauge.operators.samples import standardise_columns, strip_qualifiers
from fleetgauge.schemas import NET_IN, NET_OUT
from fleetgauge.sources.tables import read_table
from tests.support import ts_at, make_df, sample, collect_sorted

NET_COLUMNS_SCHEMA = "timestamp STRING, net_in_total_mb DOUBLE, net_out_total_mb DOUBLE"

# Thirteen minutes of samples recorded from one host: timestamp, MiB received, MiB sent.
RECORDED_CSV = """
2025-11-20T00:01:27.708708,4653.2,4345.94
2025-11-20T00:01:47.819433,4653.23,4345.98
2025-11-20T00:02:07.926350,4655.95,4346.07
2025-11-20T00:02:28.032336,4655.99,4346.13
2025-11-20T00:02:48.141810,4658.18,4346.21
2025-11-20T00:03:08.249107,4658.38,4346.3
2025-11-20T00:03:28.357631,4658.43,4346.36
2025-11-20T00:03:48.467379,4658.52,4346.44
2025-11-20T00:04:08.576612,4658.57,4346.47
2025-11-20T00:04:28.686093,4658.64,4346.6
2025-11-20T00:04:48.796630,4658.68,4346.67
2025-11-20T00:05:08.904605,4663.36,4346.87
2025-11-20T00:05:29.015646,4663.87,4346.94
2025-11-20T00:05:49.127043,4664.17,4347.17
2025-11-20T00:06:09.234326,4664.23,4347.23
2025-11-20T00:06:29.341563,4664.27,4347.29
2025-11-20T00:06:49.447128,4664.29,4347.31
2025-11-20T00:07:09.553703,4664.35,4347.36
2025-11-20T00:07:29.662121,4664.41,4347.47
2025-11-20T00:07:49.770433,4664.75,4347.55
2025-11-20T00:08:09.877559,4665.25,4347.76
2025-11-20T00:08:29.985208,4665.65,4347.84
2025-11-20T00:08:50.094513,4666.09,4348.07
2025-11-20T00:09:10.202627,4667.23,4348.17
2025-11-20T00:09:30.310645,4667.29,4348.29
2025-11-20T00:09:50.420308,4667.32,4348.33
2025-11-20T00:10:10.528069,4667.43,4348.39
2025-11-20T00:10:30.633894,4667.59,4348.44
2025-11-20T00:10:50.743375,4667.61,4348.46
2025-11-20T00:11:10.847108,4667.67,4348.52
2025-11-20T00:11:30.954302,4667.75,4348.65
2025-11-20T00:11:51.059233,4667.83,4348.73
2025-11-20T00:12:11.190654,4668.59,4349.25
2025-11-20T00:12:31.319919,4668.7,4349.33
2025-11-20T00:12:51.431837,4669.01,4349.43
2025-11-20T00:13:11.543650,4669.48,4349.81
2025-11-20T00:13:31.653988,4669.65,4350.01
2025-11-20T00:13:51.761906,4669.73,4350.12
2025-11-20T00:14:11.871526,4669.78,4350.19
"""


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [sample(0, 9.0, 1.0), sample(1e-6, 2.0, 1.0), sample(600, 4.0, 1.0)],
            [(ts_at(1e-6), ts_at(600), 2, 3.0)],
        ),
        ([sample(0, 1.0, 1.0), sample(1, 9.0, 3.0)], [(ts_at(0), ts_at(1), 2, 2.0)]),
        (
            [sample(0, 1.0, 0.0), sample(1), sample(2, 6.0, 2.0)],
            [(ts_at(0), ts_at(2), 3, 3.0)],
        ),
        ([sample(0, 1.0, 0.0)], [(ts_at(0), ts_at(0), 1, None)]),
        (
            [sample(0, 2.0, 1.0), sample(3e7, 5.0, 1.0)],
            [(ts_at(3e7), ts_at(3e7), 1, 5.0)],
        ),
        (
            [
                sample(9, 9.0, 1.0, ts_text="x"),
                sample(0, 2.0, 1.0),
                sample(0, 2.0, 1.0),
            ],
            [(ts_at(0), ts_at(0), 2, 2.0)],
        ),
        ([sample(0, ts_text="x"), sample(0, ts_text=None)], []),
    ],
    ids=[
        "open start",
        "mean of ratios",
        "missing ratios",
        "no ratio",
        "far anchor",
        "repeats",
        "no time",
    ],
)
def test_trailing_window_semantics(spark, rows, expected):
    samples_df = make_df(spark, "raw_metrics", rows)
    assert collect_sorted(compute_trailing_ratio(samples_df)) == expected
    assert collect_sorted(compute_ratio_history(samples_df))[-1:] == expected


@pytest.mark.parametrize(
    "name, kind",
    [("ts", "string"), ("ts", "timestamp_ntz"), ("Timestamp", "timestamp")],
)
def test_accepts_alternative_timestamp_column_names_and_types(spark, name, kind):
    df = spark.sql(
        f"SELECT CAST('2024-03-31 03:00:00.5' AS {kind}) AS {name}, 4 AS {NET_IN}, 2 AS {NET_OUT}"
    )
    assert collect_sorted(compute_trailing_ratio(standardise_columns(df))) == [
        (ts_at(3600.5), ts_at(3600.5), 1, 2.0)
    ]


def test_qualifiers_are_stripped_unless_names_collide(spark):
    df = spark.range(1).selectExpr("id", "id", "id")
    assert strip_qualifiers(df.toDF("db.t.a", "b", "c.")).columns == ["a", "b", "c."]
    with pytest.raises(ValueError, match="collide"):
        strip_qualifiers(df.toDF("t.a", "u.A", "b"))


def test_window_spanning_midnight_prunes_date_partitions(spark, tmp_path):
    rows = [
        sample(-7260, 1.0, 1.0),
        sample(-7140, 3.0, 1.0),
        sample(-300_000, 9.0, 1.0),
        sample(0, ts_text="x"),
    ]
    summary_df = compute_trailing_ratio(
        append_load(make_df(spark, "raw_metrics", rows), f"{tmp_path}/in")
    )
    assert summary_df.collect() == [(ts_at(-7260), ts_at(-7140), 2, 2.0)]
    assert (
        "(sample_date"
        in summary_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters: ")[1][:90]
    )
