"""Ingestion audits for data lost, duplicated or delayed between the sampler and the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.logblocks import extract_header_times
from fleetgauge.functions.times import SECOND, floor_to, from_micros, to_micros
from fleetgauge.operators.arrivals import (
    ARRIVAL_KEYS,
    arrival_anchors,
    get_landed_samples,
)
from fleetgauge.operators.joins import null_safe_join, lookup
from fleetgauge.operators.ordered import with_previous
from fleetgauge.operators.quantiles import nearest_rank, rank_values
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.workspace import materialise

_OFFSETS_PER_SLICE = 1_000_000


def count_undelivered_log_samples(
    log_files: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count each host's logged timestamps that are missing from ``samples``.

    Timestamps are compared at second precision because the logs have no fractional seconds.
    """
    logged_times = log_files.select(
        "host", F.explode(extract_header_times("file_text")).alias("ts")
    ).select("host", to_micros("ts").alias("second"), F.lit(True).alias("in_log"))
    stored_times = filter_valid_times(samples).select(
        "host", floor_to("us", SECOND).alias("second"), F.lit(False).alias("in_log")
    )
    return (
        logged_times.unionByName(stored_times)
        .groupBy("host", "second")
        .agg(
            F.bool_or("in_log").alias("logged"),
            F.expr("if(bool_and(in_log), second, NULL) AS missing"),
        )
        .filter("logged")
        .groupBy("host")
        .agg(
            F.count("*").alias("logged_count"),
            F.count("missing").alias("missing_count"),
            from_micros(F.min("missing")).alias("first_missing_ts"),
            from_micros(F.max("missing")).alias("last_missing_ts"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count offset gaps, duplicate reads and producer retries per topic and partition."""
    keys = ["topic", "msg_partition"]
    records = messages.groupBy(*keys, "msg_offset").agg(
        F.count("*").alias("reads"),
        F.bool_or(F.isnotnull("msg_value")).alias("has_value"),
    )
    offset_stats = (
        with_previous(records, keys, order="msg_offset", width=_OFFSETS_PER_SLICE)
        .groupBy(*keys)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("record_count"),
            F.expr("sum(reads - 1) AS reread_count"),
            F.expr("count_if(msg_offset - 1 > prev_msg_offset) AS gap_count"),
            F.count_if("has_value").alias("value_count"),
        )
    )

    # A record with a non-null value is either the host's first send of that payload or a retry.
    first_send_counts = (
        messages.filter("msg_value IS NOT NULL")
        .groupBy("topic", "host", F.unhex(F.sha2("msg_value", 256)))
        .agg(
            F.expr(
                "min(struct(broker_ts, msg_partition)).msg_partition AS msg_partition"
            )
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("first_count"))
    )
    return (
        offset_stats.join(first_send_counts, keys, "left")
        .withColumn(
            "missing_count", F.expr("last_offset - first_offset + 1 - record_count")
        )
        .withColumn("retry_count", F.expr("value_count - coalesce(first_count, 0)"))
        .drop("value_count", "first_count")
    )


def profile_ingestion_lag(samples: DataFrame) -> DataFrame:
    """Compute exact ingestion lag percentiles and count out-of-order rows per host.

    A negative or consistently large lag indicates clock skew.
    """
    landed_samples = materialise(
        get_landed_samples(samples).select("host", "us", "landed_us")
    )

    # Most lags are sub-second with a long tail spanning days, so bucket width grows with the lag.
    lag_bucket = F.expr("floor(signum(lag) * sqrt(abs(lag)) / 64)")
    lag_stats = (
        rank_values(
            landed_samples.selectExpr("host", "landed_us - us AS lag"),
            ["host"],
            "lag",
            lag_bucket,
        )
        .groupBy("host", F.col("value_count").alias("row_count"))
        .agg(
            F.min("lag").alias("min_lag_us"),
            nearest_rank("lag", 50).alias("p50_lag_us"),
            nearest_rank("lag", 99).alias("p99_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )

    # Arrivals entirely before their anchor are counted in full. Only those spanning it need a row-level join.
    arrivals = materialise(arrival_anchors(landed_samples))
    spanning_arrivals = arrivals.filter(
        "oldest_us < anchor_us AND anchor_us <= newest_us"
    )
    late_rows = lookup(
        landed_samples, spanning_arrivals, ARRIVAL_KEYS, counts=arrivals
    ).filter("us < anchor_us")
    out_of_order_counts = (
        arrivals.filter("newest_us < anchor_us")
        .select("host", "row_count")
        .unionByName(late_rows.select("host", F.lit(1).alias("row_count")))
        .groupBy("host")
        .agg(F.sum("row_count").alias("out_of_order_count"))
    )
    return null_safe_join(lag_stats, out_of_order_counts, ["host"], "left").fillna(
        0, "out_of_order_count"
    )
