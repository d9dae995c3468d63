"""Tests that delivery matching scales task count, rather than task size, with batch size."""

from fleetgauge.plans.streams import stream_delivery_match
from fleetgauge.sizing import BYTES_PER_TASK_SETTING
from tests.support import ts_at, make_record, sample, collect_sorted, write_tables


def test_large_batch_uses_more_tasks_and_counts_duplicate_samples(
    spark, tmp_path, configure
):
    configure(BYTES_PER_TASK_SETTING, 1024)
    messages = [
        make_record(n, f'{{"timestamp": "{ts_at(n).isoformat()}"}}') for n in range(200)
    ]
    samples = [sample(n) for n in range(200) for _ in range(n % 3)]
    matches = stream_delivery_match(
        spark, write_tables(tmp_path, metric_messages=messages * 2, raw_metrics=samples)
    )
    assert collect_sorted(matches, "msg_offset", "match_count") == [
        (n, n % 3) for n in range(200)
    ]
    assert len(matches.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
