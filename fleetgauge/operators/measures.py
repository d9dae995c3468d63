"""Mergeable aggregates, whose partial results are combined by the same aggregate function."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column


class Measure(NamedTuple):
    """A per-row ``value``, its aggregate function ``combine``, and the two-column equivalent ``pair``."""

    value: Column
    combine: Callable[[ColumnOrName], Column]
    pair: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def total(value: ColumnOrName) -> Measure:
    """Return a measure that sums the non-null values."""
    return Measure(as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def tally(value: ColumnOrName | None = None) -> Measure:
    """Return a measure that counts all rows or, if ``value`` is given, its non-null values."""
    return total(
        (F.lit(1) if value is None else as_column(value).isNotNull()).cast("long")
    )


def lowest(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(as_column(value), F.min, F.least)


def highest(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(as_column(value), F.max, F.greatest)


def values(measures: Measures) -> dict[str, Column]:
    """Map each measure's name to its per-row value expression."""
    return {name: measure.value for name, measure in measures.items()}


def build_aggregates(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute the measures from input rows."""
    return [
        measure.combine(measure.value).alias(name) for name, measure in measures.items()
    ]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return aggregate expressions that merge partial results from columns named after the measures."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]


def merge_aggregates_over(measures: Measures, window: WindowSpec) -> dict[str, Column]:
    """Return expressions that merge partial results like :func:`merge_aggregates`, but over ``window``."""
    return {
        name: measure.combine(name).over(window) for name, measure in measures.items()
    }


def to_partial_measures(measures: Measures) -> Measures:
    """Return copies of the measures that read partial results from the columns named after them."""
    return {
        name: measure._replace(value=F.col(name)) for name, measure in measures.items()
    }
