"""End-to-end tests of each CLI command, from arguments to stored output."""

import json

import pytest

from fleetgauge.cli import main
from fleetgauge.sources.tables import append_table
from tests.support import Inbox, ts_at, make_df, make_record, sample, collect_sorted

READING = {
    "host": "a",
    "ts": ts_at(0),
    "cpu_percent": 1.5,
    "bytes_recv": 2**21,
    "bytes_sent": 2**20,
}
MESSAGE = (
    '{"timestamp": "2024-03-31T02:00:00", "net_in_total_mb": 4, "net_out_total_mb": 2}'
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, source, *options, table=""):
        main([name, str(source), f"{tmp_path}/out", *options])
        return spark.read.parquet(f"{tmp_path}/out/{table}")

    return run_command


@pytest.fixture
def samples(spark):
    return make_df(
        spark,
        "raw_metrics",
        [sample(0, 1.0, 1.0), sample(90, 2.0, 1.0), sample(200, 3.0, 1.0)],
    )


def populate_inbox(tmp_path, table, rows):
    inbox = Inbox(tmp_path, table)
    inbox.drop(rows)
    return inbox.path


def test_ratio(run, samples, tmp_path):
    append_table(samples, f"{tmp_path}/in")
    assert collect_sorted(run("ratio", f"{tmp_path}/in", "--minutes", "2")) == [
        (ts_at(90), ts_at(200), 2, 2.5)
    ]


def test_ratio_by(run, samples, tmp_path):
    append_table(samples, f"{tmp_path}/in")
    assert collect_sorted(
        run("ratio-by", f"{tmp_path}/in", "--as-of", ts_at(90).isoformat())
    ) == [("a", ts_at(0), ts_at(90), 2, 1.5)]


def test_ratio_text(spark, tmp_path):
    packed = populate_inbox(
        tmp_path, "warehouse_files", [("rows", "a", "2024-03-31T02:00:00")]
    )
    main(["ratio-text", str(packed), f"{tmp_path}/out", "--packed"])
    assert spark.read.text(f"{tmp_path}/out").first().value.split("\x01")[2:] == [
        "1",
        "\\N",
        "a",
    ]


def test_chain(run, tmp_path):
    summaries = run(
        "chain", populate_inbox(tmp_path, "readings", [READING]), table="summaries"
    )
    assert collect_sorted(summaries) == [("a", ts_at(0), ts_at(0), 1, 2.0)]


def test_shape(run, tmp_path):
    samples_df = run(
        "shape",
        populate_inbox(tmp_path, "readings", [READING]),
        "--once",
        "--metrics",
        "CPU",
        table="samples",
    )
    assert collect_sorted(samples_df) == [("a", "2024-03-31T02:00:00", 1.5, 0)]


def test_fan_out(run, tmp_path):
    samplers = populate_inbox(
        tmp_path,
        "samplers",
        [{"host": "a", "kafka_enabled": True, "metric_groups": "cpu"}],
    )
    readings = populate_inbox(tmp_path, "readings", [READING])
    outbox_df = run(
        "fan-out", readings, "--once", "--samplers", str(samplers), table="outbox"
    )
    assert collect_sorted(outbox_df, "value") == [
        (b'{"timestamp": "2024-03-31T02:00:00", "cpu_load_percent": 1.5}',)
    ]


def test_ingest(run, tmp_path):
    topic = populate_inbox(
        tmp_path,
        "metric_messages",
        [make_record(offset, MESSAGE) for offset in range(5)],
    )
    summaries = run(
        "ingest",
        topic,
        "--once",
        "--summarise",
        "--start",
        '{"0": 3}',
        table="summaries",
    )
    assert collect_sorted(summaries, "points_count", "avg_ratio_in_out") == [(2, 2.0)]


def test_ratio_reads_ingest_output(run, tmp_path):
    topic = populate_inbox(
        tmp_path, "metric_messages", [make_record(0, MESSAGE), make_record(1, "{}")]
    )
    main(["ingest", str(topic), f"{tmp_path}/landed", "--once"])
    assert collect_sorted(run("ratio", f"{tmp_path}/landed/samples")) == [
        (ts_at(0), ts_at(0), 1, 2.0)
    ]


def test_ingest_files(run, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / "a.json").write_text(MESSAGE)
    assert collect_sorted(
        run("ingest-files", tmp_path / "staging", "--once", table="samples"),
        "host",
        "ts",
    ) == [(None, ts_at(0))]


def test_plan(spark, awkward_dir, tmp_path, capsys):
    main(["plan", "silent_hosts", awkward_dir])
    assert "never_seen" in capsys.readouterr().out
    main(["plan", "run_report", awkward_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_ratio_with_previews(run, samples, tmp_path, capsys):
    append_table(samples, f"{tmp_path}/in")
    assert run("ratio", f"{tmp_path}/in", "--preview").count() == 1
    assert capsys.readouterr().out.count("|row_no|") == 2


def test_fan_out_with_global_settings(run, tmp_path):
    readings = populate_inbox(tmp_path, "readings", [READING])
    outbox_df = run(
        "fan-out",
        readings,
        "--once",
        "--metrics",
        "cpu",
        "--topic",
        "trial",
        "--output",
        "all",
        table="outbox",
    )
    value = b'{"timestamp": "2024-03-31T02:00:00", "cpu_load_percent": 1.5}'
    assert collect_sorted(outbox_df, "topic", "value") == [("trial", value)]
    assert len(list(tmp_path.glob("out/logs/*/log=all-*"))) == 1


def test_ingest_maintains_catalog_table_readable_by_ratio(spark, run, tmp_path):
    topic = Inbox(tmp_path, "metric_messages")
    ingest_args = ["ingest", str(topic.path), f"{tmp_path}/landed here", "--once"]
    topic.drop([make_record(0, MESSAGE)])
    main(ingest_args)
    topic.drop([make_record(0, MESSAGE), make_record(1, MESSAGE), make_record(2, "{}")])
    for _ in range(2):
        main([*ingest_args, "--table", "landed_samples"])
        assert collect_sorted(spark.table("landed_samples"), "msg_offset", "ts") == [
            (0, ts_at(0)),
            (1, ts_at(0)),
            (2, None),
        ]
    assert collect_sorted(run("ratio", "landed_samples")) == [
        (ts_at(0), ts_at(0), 2, 2.0)
    ]
    with pytest.raises(ValueError, match="already names"):
        main(
            [
                "ingest",
                str(topic.path),
                f"{tmp_path}/elsewhere",
                "--once",
                "--table",
                "landed_samples",
            ]
        )


def test_system_only_logs_without_publish_flag(spark, tmp_path):
    readings = Inbox(tmp_path, "readings")
    command = [
        "system",
        str(readings.path),
        f"{tmp_path}/out",
        "--table",
        "sent",
        "--summaries",
        "sent_ratios",
    ]
    readings.drop([READING])
    main(command)
    assert (
        spark.table("sent").isEmpty()
        and len(list(tmp_path.glob("out/sampler/logs/*/log=stdout-*"))) == 1
    )
    readings.drop([READING])
    main([*command, "--publish", "--metrics", "net"])
    assert collect_sorted(
        spark.table("sent"), "cpu_load_percent", "net_in_total_mb"
    ) == [(None, 2.0)]
    assert collect_sorted(spark.table("sent_ratios")) == [(ts_at(0), ts_at(0), 1, 2.0)]
