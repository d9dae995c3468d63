"""Byte conversions, ratios and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.schemas import NET_IN, NET_OUT

MIB = 2**20
GIB = 2**30


def _convert_bytes(byte_count: ColumnOrName, unit: int) -> Column:
    # Scale whole units and the remainder separately so both stay exact, avoiding false rounding ties.
    byte_count = as_column(byte_count)
    remainder = byte_count % unit
    return (
        (byte_count - remainder) * (100 / unit) + F.rint(remainder * (100 / unit))
    ) / 100


def bytes_to_mb(byte_count: ColumnOrName) -> Column:
    """Convert bytes to MiB, rounded half-even to two decimals."""
    return _convert_bytes(byte_count, MIB)


def bytes_to_gb(byte_count: ColumnOrName) -> Column:
    """Convert bytes to GiB, rounded half-even to two decimals."""
    return _convert_bytes(byte_count, GIB)


def ratio_in_out() -> Column:
    """Return the inbound/outbound counter ratio, or null if either counter is null or outbound is zero."""
    return F.try_divide(NET_IN, NET_OUT)


def percent_of(used: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``used`` as a percentage of ``total``, or null if the total is not positive."""
    total = as_column(total)
    return F.when(total > 0, 100.0 * as_column(used) / total)


def number_text(value: ColumnOrName) -> Column:
    """A double as a plain decimal with the fewest digits: ``23456789.1``, not ``2.34567891E7``."""
    value = as_column(value)
    formatted = F.call_function("format_number", value, F.lit("0.0" + "#" * 19))
    # The cast is faster, but only avoids scientific notation within this range.
    return F.when(
        F.abs(value).between(0.001, 9_999_999.0), value.cast("string")
    ).otherwise(formatted)
