"""Traffic accounting from the cumulative network counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_to_date,
    floor_to,
    from_micros,
)
from fleetgauge.operators.counters import any_counter_reset, compute_traffic_intervals
from fleetgauge.operators.intervals import split_at_periods
from fleetgauge.operators.measures import highest, lowest, tally
from fleetgauge.operators.ordered import aggregate_runs, with_running_aggregates
from fleetgauge.operators.samples import deduplicate_points
from fleetgauge.schemas import COUNTERS, NET_IN, NET_OUT
from fleetgauge.workspace import materialise

# Traffic across a longer sampling gap cannot be attributed to a slot of a few minutes.
MAX_SLOT_INTERVAL_US = 10 * MINUTE


def compute_interval_rates(samples: DataFrame) -> DataFrame:
    """Compute the traffic volume and rate between each host's consecutive points."""
    return (
        compute_traffic_intervals(samples)
        .select(
            "host",
            from_micros("us").alias("ts"),
            F.expr(f"(us - prev_us) / {SECOND} AS elapsed_s"),
            "rebooted",
            "in_mb",
            "out_mb",
        )
        .selectExpr(
            "*",
            "in_mb / elapsed_s AS in_mb_per_s",
            "out_mb / elapsed_s AS out_mb_per_s",
        )
    )


def find_uptime_periods(samples: DataFrame) -> DataFrame:
    """Return each host's periods between counter resets, with the traffic from first to last point."""
    measures = {
        "last_us": highest("us"),
        "point_count": tally(),
        "first_in": lowest(NET_IN),
        "last_in": highest(NET_IN),
        "first_out": lowest(NET_OUT),
        "last_out": highest(NET_OUT),
    }
    periods = aggregate_runs(
        deduplicate_points(samples, *COUNTERS),
        ["host"],
        COUNTERS,
        any_counter_reset(COUNTERS),
        measures,
    )
    return with_running_aggregates(
        materialise(periods), ["host"], {"boot_no": tally()}, "first_us"
    ).select(
        "host",
        "boot_no",
        from_micros("first_us").alias("first_ts"),
        from_micros("last_us").alias("last_ts"),
        "point_count",
        F.expr("last_in - first_in AS in_mb"),
        F.expr("last_out - first_out AS out_mb"),
    )


def aggregate_hourly_traffic(samples: DataFrame) -> DataFrame:
    """Aggregate traffic by host and hour, prorating intervals of up to an hour across hour boundaries."""
    return (
        split_at_periods(
            compute_traffic_intervals(samples, longest=HOUR), "prev_us", "us", HOUR
        )
        .withColumn("share", F.expr("overlap / (us - prev_us)"))
        .groupBy("host", from_micros("period").alias("hour_start"))
        .agg(
            F.expr(f"sum(overlap) / {SECOND} AS covered_s"),
            F.expr("sum(in_mb * share) AS in_mb"),
            F.expr("sum(out_mb * share) AS out_mb"),
        )
    )


def find_busiest_hosts(samples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hosts by total traffic per date. Each interval is attributed to its end date."""
    daily_traffic = (
        compute_traffic_intervals(samples)
        .groupBy(micros_to_date("us").alias("sample_date"), "host")
        .agg(
            F.expr("round(sum(in_mb), 2) AS in_mb"),
            F.expr("round(sum(out_mb), 2) AS out_mb"),
            F.expr("round(sum(in_mb) + sum(out_mb), 2) AS total_mb"),
        )
    )
    # Spark applies the rank limit in every task before the shuffle, so no task receives all rows for a date.
    rank = F.row_number().over(
        Window.partitionBy("sample_date").orderBy(F.desc("total_mb"), "host")
    )
    ranked = daily_traffic.select(
        "sample_date", rank.alias("rank_no"), "host", "in_mb", "out_mb", "total_mb"
    )
    return ranked.filter(F.col("rank_no") <= top_n)


def aggregate_slot_traffic(samples: DataFrame, slot_width_us: int) -> DataFrame:
    """Sum ``in_mb`` and ``out_mb`` by host and time ``slot``. Each interval is attributed to the slot it ends in."""
    return (
        compute_traffic_intervals(samples, MAX_SLOT_INTERVAL_US)
        .groupBy("host", floor_to("us", slot_width_us).alias("slot"))
        .agg(F.sum("in_mb").alias("in_mb"), F.sum("out_mb").alias("out_mb"))
    )


def compute_site_bandwidth_p95(samples: DataFrame, samplers: DataFrame) -> DataFrame:
    """Compute each site's 95th-percentile rate over five-minute slots, as used in burstable billing."""
    slot_seconds = 300
    slot_rates = (
        aggregate_slot_traffic(samples, slot_seconds * SECOND)
        .join(samplers, "host", "left")
        .groupBy("site", "slot")
        .agg(
            F.expr(f"sum(in_mb) / {slot_seconds} AS in_rate"),
            F.expr(f"sum(out_mb) / {slot_seconds} AS out_rate"),
        )
    )
    # A site has at most 288 slots per day regardless of its size, so the built-in exact percentile is safe.
    return slot_rates.groupBy("site").agg(
        F.count("*").alias("slot_count"),
        F.expr(
            "percentile_disc(0.95) WITHIN GROUP (ORDER BY in_rate) AS p95_in_mb_per_s"
        ),
        F.expr(
            "percentile_disc(0.95) WITHIN GROUP (ORDER BY out_rate) AS p95_out_mb_per_s"
        ),
    )


def detect_ratio_shifts(samples: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return ten-minute slots whose in/out ratio is more than ``factor`` times above or below the host's median."""
    relative_ratio = F.round(F.col("slot_ratio") / F.col("usual_ratio"), 4)
    return (
        aggregate_slot_traffic(samples, 10 * MINUTE)
        .filter("in_mb > 0 AND out_mb > 0")
        .select(
            "host",
            from_micros("slot").alias("slot_start"),
            F.expr("in_mb / out_mb AS slot_ratio"),
        )
        .withColumn(
            "usual_ratio", F.median("slot_ratio").over(Window.partitionBy("host"))
        )
        .filter((relative_ratio > factor) | (relative_ratio < 1 / factor))
    )
