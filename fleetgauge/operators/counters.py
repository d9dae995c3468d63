"""Operators for cumulative counters that reset to zero when their host reboots."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.ordered import with_previous
from fleetgauge.operators.samples import deduplicate_points
from fleetgauge.schemas import COUNTERS, NET_IN, NET_OUT


def any_counter_reset(counters: Iterable[str]) -> Column:
    """Return whether any counter is below its ``prev_<counter>``, which indicates a host reboot."""
    return F.expr(" OR ".join(f"{name} < prev_{name}" for name in counters))


def counter_increases(counters: Mapping[str, str]) -> dict[str, Column]:
    """Return ``rebooted`` and each counter's delta from ``prev_<counter>``, keyed by the given output names.

    After a reboot, all deltas are measured from zero. All columns are null when there is no previous row.
    """
    rebooted = any_counter_reset(counters.values())
    deltas = {
        name: F.when(rebooted, F.col(counter)).otherwise(
            F.expr(f"{counter} - prev_{counter}")
        )
        for name, counter in counters.items()
    }
    return {"rebooted": rebooted, **deltas}


def compute_traffic_intervals(
    samples: DataFrame, longest: int | None = None
) -> DataFrame:
    """Compute ``rebooted``, ``in_mb`` and ``out_mb`` from ``prev_us`` to ``us`` for points with both counters.

    Intervals longer than ``longest`` microseconds are dropped.
    """
    return (
        with_previous(deduplicate_points(samples, *COUNTERS), ["host"], COUNTERS)
        .filter(
            "prev_us IS NOT NULL" if longest is None else f"us - prev_us <= {longest}"
        )
        .withColumns(counter_increases({"in_mb": NET_IN, "out_mb": NET_OUT}))
    )
