"""Threshold alerting and spike detection on per-host time series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.gauges import OUTAGE_THRESHOLD_US
from fleetgauge.functions.times import SECOND, from_micros, duration_to_micros
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.measures import highest, tally, total
from fleetgauge.operators.ordered import with_previous, with_running_aggregates
from fleetgauge.operators.samples import deduplicate_points, filter_valid_times
from fleetgauge.operators.sliding import with_trailing_aggregates
from fleetgauge.schemas import CPU, METRICS
from fleetgauge.workspace import materialise

_HOLD_DURATION_MET = f"us - first_us >= hold_s * {SECOND}L"


def find_unknown_metric_rules(rules: DataFrame) -> DataFrame:
    """Return rules that reference an unknown metric and therefore can never fire."""
    return rules.filter(~F.col("metric_name").isin(*METRICS))


def _find_breaching_points(
    samples: DataFrame, samplers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return points that breach an applicable rule's threshold, with their ``position`` in the metric's series."""
    valid_rules = rules.filter(F.col("metric_name").isin(*METRICS))
    metric_names = sorted(
        row.metric_name
        for row in valid_rules.select("metric_name").distinct().collect()
    ) or [CPU]
    series_keys = ["host", "own_role"]
    host_roles = samplers.selectExpr("host", "host_role AS own_role")
    points = lookup(
        filter_valid_times(samples).select("host", "us", *metric_names),
        host_roles,
        ["host"],
        "left",
    )

    # Number the points of all metrics in one wide-format pass; only breaches are shuffled after that.
    wide = points.groupBy(*series_keys, "us").agg(
        *[F.max(name).alias(name) for name in metric_names]
    )
    numbered = with_running_aggregates(
        wide, series_keys, {f"{name}_position": tally(name) for name in metric_names}
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_position" for name in metric_names
    )
    unpivoted = numbered.selectExpr(
        *series_keys,
        "us",
        f"stack({len(metric_names)}, {stack_args}) AS (metric_name, value, position)",
    )
    return (
        lookup(unpivoted, valid_rules, ["metric_name"])
        .filter("host_role IS NULL OR host_role = own_role")
        .filter("if(fires_above, value > threshold, value < threshold)")
        .select("rule_id", "fires_above", "hold_s", "host", "us", "value", "position")
    )


def _assign_breach_runs(
    samples: DataFrame, samplers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Label each breaching point with ``first_us``, the start of its run of consecutive breaches."""
    lagged = with_previous(
        materialise(_find_breaching_points(samples, samplers, rules)),
        ["rule_id", "host"],
        ["position"],
    )
    run_start = F.expr(
        f"if(position = prev_position + 1 AND us - prev_us <= {OUTAGE_THRESHOLD_US}, NULL, us)"
    )
    breaches = materialise(
        lagged.withColumn("first_us", run_start).drop(
            "position", "prev_position", "prev_us"
        )
    )
    return with_running_aggregates(
        breaches, ["rule_id", "host"], {"first_us": highest("first_us")}
    )


def find_alerting_points(
    samples: DataFrame, samplers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the points at which a rule is firing. ``rule_id``, ``host`` and ``first_us`` identify an alert."""
    return (
        _assign_breach_runs(samples, samplers, rules)
        .filter(_HOLD_DURATION_MET)
        .select("rule_id", "host", "first_us", "us")
    )


def find_sustained_breaches(
    samples: DataFrame, samplers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return runs of consecutive threshold breaches that last at least the rule's hold duration.

    A run ends at a non-breaching point or an outage. A rule without a role applies to all hosts.
    """
    return (
        _assign_breach_runs(samples, samplers, rules)
        .groupBy("rule_id", "host", from_micros("first_us").alias("first_ts"))
        .agg(
            from_micros(F.max("us")).alias("last_ts"),
            from_micros(F.expr(f"min(us) FILTER (WHERE {_HOLD_DURATION_MET})")).alias(
                "fired_at"
            ),
            F.count("*").alias("point_count"),
            F.expr("if(bool_and(fires_above), max(value), min(value)) AS worst_value"),
        )
        .filter("fired_at IS NOT NULL")
    )


def detect_cpu_spikes(
    samples: DataFrame,
    baseline: timedelta = timedelta(hours=1),
    min_points: int = 10,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return CPU points whose absolute z-score against the host's preceding ``baseline`` exceeds ``z_threshold``.

    The standard deviation has a floor of one percentage point to avoid flagging noise on idle hosts.
    """
    cpu = F.col(CPU)
    moments = {
        "baseline_count": tally(),
        "sum_1": total(cpu),
        "sum_2": total(cpu * cpu),
    }
    return (
        with_trailing_aggregates(
            deduplicate_points(samples, CPU),
            ["host"],
            duration_to_micros(baseline),
            moments,
            include_current=False,
        )
        .filter(F.col("baseline_count") >= min_points)
        .withColumn("baseline_avg", F.expr("sum_1 / baseline_count"))
        .withColumn(
            "baseline_sd",
            F.expr(
                "sqrt(greatest(sum_2 / baseline_count - baseline_avg * baseline_avg, 1))"
            ),
        )
        .withColumn("z_score", F.expr(f"({CPU} - baseline_avg) / baseline_sd"))
        .filter(F.round(F.abs("z_score"), 6) > z_threshold)
        .select(
            "host",
            from_micros("us").alias("ts"),
            CPU,
            "baseline_count",
            "baseline_avg",
            "baseline_sd",
            "z_score",
        )
    )
