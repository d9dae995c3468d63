"""Data quality checks that quarantine invalid samples and malformed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.samples import with_time
from fleetgauge.operators.shaping import decode, rejected
from fleetgauge.schemas import CPU, METRIC_GROUPS, METRICS
from fleetgauge.sources.tables import append_table
from fleetgauge.workspace import cached

# Failure conditions, in the order their reasons are reported. A condition that evaluates to null is not a failure.
RULES = {
    "bad_time": "ts IS NULL",
    "cpu_range": f"{CPU} NOT BETWEEN 0 AND 100",
    "negative": " OR ".join(f"{name} < 0" for name in METRICS if name != CPU),
    "over_total": " OR ".join(
        f"greatest({r}_used_gb, {r}_free_gb) > {r}_total_gb" for r in ("ram", "disk")
    ),
    "partial_group": " OR ".join(
        f"isnull({first}) != isnull({other})"
        for first, *others in METRIC_GROUPS.values()
        for other in others
    ),
}


def with_failure_reasons(samples: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules that is empty for valid samples."""
    failed_rules = [
        F.when(F.expr(condition), name) for name, condition in RULES.items()
    ]
    return with_time(samples).select(
        *samples.columns, F.concat_ws(",", *failed_rules).alias("reasons")
    )


def validate_samples(
    samples: DataFrame, clean_table: str, quarantine_table: str
) -> DataFrame:
    """Append each sample to the clean or quarantine table, print failures per rule, and return the quarantine table."""
    validated = with_failure_reasons(samples)
    append_table(validated.filter("reasons = ''").drop("reasons"), clean_table)
    with cached(validated.filter("reasons != ''")) as invalid:
        counts = invalid.agg(
            *[F.count_if(F.col("reasons").contains(name)).alias(name) for name in RULES]
        ).first()
        print(
            "Samples that break each rule:",
            ", ".join(f"{name}={counts[name]}" for name in RULES),
        )
        return append_table(invalid, quarantine_table)


def quarantine_messages(messages: DataFrame, quarantine_table: str) -> DataFrame:
    """Append distinct malformed messages with their payload, size and reason, and return the quarantine table."""
    malformed = (
        rejected(decode(messages, "msg_value"))
        .select(*messages.columns, "reason")
        .distinct()
    )
    size_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")
    return append_table(
        malformed.withColumn("size_bytes", size_bytes), quarantine_table
    )
