"""Tests that text exports scale task count, rather than task size, with input size."""

import pyarrow.parquet as pq
import pytest

from fleetgauge.operators.joins import BROADCAST_SETTING
from fleetgauge.sizing import BYTES_PER_TASK_SETTING, small_tasks
from tests.support import make_arrow_table, sample, collect_sorted


@pytest.fixture
def stored_samples(spark, tmp_path):
    path = tmp_path / "all 100%.parquet"
    pq.write_table(
        make_arrow_table("raw_metrics", [sample(n, host=f"h{n}") for n in range(400)]),
        path,
        row_group_size=50,
    )
    return spark.read.parquet(str(path))


def test_sizing_keeps_smaller_split_size_and_restores_session_config(
    spark, configure, stored_samples
):
    configure(BYTES_PER_TASK_SETTING, 2048)
    configure("spark.sql.files.maxPartitionBytes", "1k")
    keys = ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes")
    keys += ("adaptive.coalescePartitions.initialPartitionNum",)

    def get_settings():
        return [spark.conf.get(f"spark.sql.{key}") for key in keys]

    original_settings = get_settings()
    with pytest.raises(InterruptedError), small_tasks(stored_samples):
        split_size, advisory_size, num_partitions = get_settings()
        raise InterruptedError
    assert (split_size, advisory_size) == ("1k", "2048") and int(num_partitions) > 8
    assert get_settings() == original_settings
