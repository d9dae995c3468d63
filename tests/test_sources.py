"""Tests for the on-disk layout and read behavior of tables, text files and brokers."""

import json
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import quote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetgauge.operators.joins import BROADCAST_SETTING
from fleetgauge.operators.shaping import shape
from fleetgauge.schemas import METRICS
from fleetgauge.sources import textlog, warehouse
from fleetgauge.sources.broker import (
    FolderBroker,
    KafkaBroker,
    Subscription,
    from_kafka,
    to_kafka_records,
)
from fleetgauge.sources.commits import BatchTable, UpsertTable
from fleetgauge.sources.textfiles import TextFiles
from fleetgauge.workspace import new_scratch_path, get_shared_folder
from tests.support import ts_at, make_df, sample, read_stored_rows, collect_sorted

HOST_VALUE_SCHEMA = "host STRING, value BIGINT"


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "'x' AS host", "if(id = 7, raise_error('stopped halfway'), id) AS value"
    )


def make_cpu_samples(spark, *hosts):
    return shape(
        make_df(
            spark,
            "readings",
            [{"host": host, "ts": ts_at(0.5), "cpu_percent": 3.5} for host in hosts],
        )
    )


def read_committed_text(folder):
    return "".join(path.read_text() for path in folder.glob("load-*/part-*"))


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), HOST_VALUE_SCHEMA)
    table.append(0, make_df(spark, HOST_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped halfway"):
        table.append(1, make_failing_df(spark))

    reopened = BatchTable(spark, str(tmp_path), HOST_VALUE_SCHEMA)
    reopened.append(0, make_df(spark, HOST_VALUE_SCHEMA, [("again", 1)]))
    reopened.append(1, make_df(spark, HOST_VALUE_SCHEMA, [("b", 2)]))
    assert (
        collect_sorted(reopened.read())
        == collect_sorted(spark.read.parquet(str(tmp_path)))
        == [("a", 1, 0), ("b", 2, 1)]
    )


def test_concurrent_writer_cannot_overwrite_batch(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(spark, str(tmp_path), HOST_VALUE_SCHEMA) for _ in range(2)
    )
    first_writer.append(0, make_df(spark, HOST_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(OSError, match="another job"):
        second_writer.append(0, make_df(spark, HOST_VALUE_SCHEMA, [("b", 1)]))
    assert collect_sorted(first_writer.read()) == [("a", 1, 0)]


@pytest.mark.parametrize("fold_after", [0, 1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, fold_after):
    initial_rows = [("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", -1)]
    changes = [initial_rows, [("a", 5)], [(None, -1), ("c", 6)], [], [(None, 7)]]
    for version, rows in enumerate(changes * 2):
        table = UpsertTable(
            spark, str(tmp_path), HOST_VALUE_SCHEMA, ["host"], fold_after
        )
        table.upsert(
            version % len(changes),
            make_df(spark, HOST_VALUE_SCHEMA, rows),
            remove=F.col("value") < 0,
        )
    assert collect_sorted(table.read()) == [(None, 7), ("a", 5), ("b", 4), ("c", 6)]
    assert collect_sorted(table.read(before=3)) == [("a", 5), ("b", 4), ("c", 6)]

    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert set(table.superseded()) == {
        str(folder)
        for folder in tmp_path.iterdir()
        if folder.name not in active_folders
    }
    assert ("full-0" in active_folders) == (fold_after == 16)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), HOST_VALUE_SCHEMA, ["host"], fold_after=1)
    table.replace(
        0, spark.range(100_000).selectExpr("string(id) AS host", "id AS value")
    )
    for version in range(1, 4):
        table.upsert(version, make_df(spark, HOST_VALUE_SCHEMA, [("7", -version)]))
    assert table.superseded() == []
    assert collect_sorted(table.read().filter("host = '7'")) == [("7", -3)]


def test_key_predicate_is_pushed_down_to_every_version_scan(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    table = UpsertTable(spark, str(tmp_path), HOST_VALUE_SCHEMA, ["host"])
    for version in range(2):
        table.upsert(
            version, make_df(spark, HOST_VALUE_SCHEMA, [("a", version), ("b", version)])
        )
    filtered_df = table.read(where="host = 'a'")
    scans = re.findall(
        r"PushedFilters: \[.*?\]",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert len(scans) == 3 and all("EqualTo(host,a)" in scan for scan in scans)
    assert collect_sorted(filtered_df) == [("a", 1)]


def test_failed_or_stale_version_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), HOST_VALUE_SCHEMA, ["host"])
    table.replace(5, make_df(spark, HOST_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(6, make_failing_df(spark))
    with pytest.raises(ValueError, match="older"):
        table.upsert(4, make_df(spark, HOST_VALUE_SCHEMA, [("b", 1)]))
    assert collect_sorted(
        UpsertTable(spark, str(tmp_path), HOST_VALUE_SCHEMA, ["host"]).read()
    ) == [("a", 1)]


@pytest.mark.parametrize(
    "table, read",
    [
        (
            "warehouse_files",
            lambda spark, path, packed: warehouse.parse_samples(
                TextFiles(path, packed).lines(spark)
            ),
        ),
        (
            "log_files",
            lambda spark, path, packed: textlog.parse_logs(
                TextFiles(path, packed).whole(spark)
            ),
        ),
    ],
)
def test_text_files_and_packed_table_return_same_rows(
    spark, fleet_dir, tmp_path, table, read
):
    for file in read_stored_rows(fleet_dir, table):
        path = (
            tmp_path
            / ("" if file["host"] is None else f"host={quote(file['host'], safe='')}")
            / file["file_path"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    unpacked_df = read(spark, str(tmp_path), False)
    packed_df = read(spark, f"{fleet_dir}/{table}.parquet", True)
    assert collect_sorted(unpacked_df.drop("file_path")) == collect_sorted(
        packed_df.drop("file_path")
    )


def test_file_count_does_not_grow_with_host_count(spark, tmp_path):
    samples = make_df(
        spark,
        "raw_metrics",
        [sample(n, 1.0, 2.0, host=f"host-{n}") for n in range(200)],
    ).coalesce(2)
    warehouse.export_samples(samples, f"{tmp_path}/text")
    assert len(list(tmp_path.rglob("*.txt"))) == 2
    compacted_df = warehouse.compact_samples(
        spark, TextFiles(f"{tmp_path}/text"), f"{tmp_path}/typed"
    )
    assert collect_sorted(compacted_df, "ts_text", *METRICS) == collect_sorted(
        samples, "ts_text", *METRICS
    )
    assert len(compacted_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "damage",
    [
        lambda file, lines: file.write_text("".join(lines[1:])),
        lambda file, lines: file.write_text("".join(reversed(lines))),
        lambda file, lines: file.write_text(""),
        lambda file, lines: file.with_name("extra.txt").write_text(lines[0]),
    ],
    ids=["lost line", "swapped lines", "emptied file", "extra file"],
)
def test_reading_corrupted_export_raises(spark, tmp_path, damage):
    warehouse.export_samples(
        make_df(spark, "raw_metrics", [sample(0), sample(1, host="b")]).coalesce(1),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("load-*/part-*.txt")
    damage(file, file.read_text().splitlines(keepends=True))
    with pytest.raises((OSError, SparkRuntimeException), match="not what was written"):
        warehouse.read_exported_samples(spark, str(tmp_path)).count()


def test_log_append_preserves_existing_and_duplicate_blocks(spark, tmp_path):
    textlog.append_log(make_cpu_samples(spark, "a", None), str(tmp_path))
    textlog.append_log(make_cpu_samples(spark, "a"), str(tmp_path))
    block = "[2024-03-31 02:00:00]\n  cpu_load_percent = 3.5"
    assert read_committed_text(tmp_path) == f"{block}\n" * 3
    assert collect_sorted(textlog.read_log(spark, str(tmp_path))) == [
        (host, ts_at(0.5), block) for host in (None, "a", "a")
    ]
    parsed_df = textlog.parse_logs(TextFiles(str(tmp_path)).whole(spark))
    assert collect_sorted(parsed_df, "ts", "cpu_load_percent") == [(ts_at(0), 3.5)] * 3


def test_log_can_be_written_to_stdout(spark, capsys):
    textlog.append_log(make_cpu_samples(spark, "a"), "stdout")
    assert (
        capsys.readouterr().out == "[2024-03-31 02:00:00]\n  cpu_load_percent = 3.5\n"
    )


def test_kafka_records_store_host_in_header(spark):
    sent_df = to_kafka_records(make_cpu_samples(spark, "узел", None), "trial")
    assert collect_sorted(sent_df, "topic", "key") == [("trial", None)] * 2
    received_df = sent_df.selectExpr(
        "*",
        "3 AS partition",
        "7L AS offset",
        "TIMESTAMP '2024-03-31 02:00:00Z' AS timestamp",
    )
    value = b'{"timestamp": "2024-03-31T02:00:00.500000", "cpu_load_percent": 3.5}'
    assert collect_sorted(from_kafka(received_df)) == [
        ("trial", 3, 7, ts_at(0), host, value) for host in (None, "узел")
    ]


def test_subscription_maps_to_kafka_options():
    options = KafkaBroker("broker.test:9092").source_options(
        Subscription("trial", {0: 5}, 1000)
    )
    assert json.loads(options.pop("startingOffsets")) == {"trial": {"0": 5}}
    assert options == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "trial",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "1000",
    }


def test_folder_broker_rejects_latest_starting_offset(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest"):
        FolderBroker(str(tmp_path)).subscribe(spark, Subscription(start="latest"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.test:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
