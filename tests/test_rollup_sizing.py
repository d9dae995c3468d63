"""Test that rollup parallelism scales with input size, keeping the number of groups per task low."""

import re

from fleetgauge.analytics.gauges import compute_rollups
from fleetgauge.plans.reports import gauge_rollups
from fleetgauge.sizing import BYTES_PER_TASK_SETTING
from tests.support import assert_matches_sql, make_df, sample, write_tables

SAMPLES = [
    sample(400 * n, host=f"h{n % 2}", cpu_load_percent=n / 4, ram_used_gb=n % 3 or None)
    for n in range(400)
]


def test_rollup_shuffle_keys_exclude_metric_name(spark):
    plan = (
        compute_rollups(make_df(spark, "raw_metrics", SAMPLES))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffles and not any("metric_name" in keys for keys in shuffles)


def test_rollup_task_count_scales_with_input_size(spark, tmp_path, configure):
    configure(BYTES_PER_TASK_SETTING, 512)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    data_dir = write_tables(tmp_path, raw_metrics=SAMPLES)
    rollups_df = gauge_rollups(spark, data_dir)
    assert_matches_sql(rollups_df, "gauge_rollups", data_dir)
    assert len(rollups_df.inputFiles()) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
