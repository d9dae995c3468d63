"""Helpers for timezone-naive timestamps (``TIMESTAMP_NTZ``).

Samples use their host's wall-clock time. Spark's ``date_trunc``, ``date_format`` and ``unix_micros``
convert through the session time zone, which shifts timestamps in a daylight-saving gap. All arithmetic
here uses integer microseconds since the epoch, so results are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The cast validates the digits and the date, but alone it would also accept partial timestamps and time zones.
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-..-..[T ]..:..:[0-9]{2}(?:\.[0-9]{1,6}+)?+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_WHOLE_SECOND_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_FRACTION_LENGTH = len("YYYY-MM-DD HH:MM:SS.ffffff")


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff]``, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        (text >= "0001") & text.rlike(_TIMESTAMP_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def time_text(ts: ColumnOrName, separator: str = "T") -> Column:
    """Format a timestamp as samplers do: with six fractional digits, or none if the fraction is zero."""
    ts_string = as_column(ts).cast("string")
    padded = F.when(
        ts_string.contains("."), F.rpad(ts_string, _FRACTION_LENGTH, "0")
    ).otherwise(ts_string)
    return (
        padded if separator == " " else F.replace(padded, F.lit(" "), F.lit(separator))
    )


def format_to_seconds(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return F.substring(as_column(ts).cast("string"), 1, _WHOLE_SECOND_LENGTH)


def time_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret the datetime in the system time zone."""
    if dt.tzinfo is not None:
        raise ValueError(f"sample times have no zone, but {dt} has one")
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"a duration must be positive, got {duration}")
    return duration // timedelta(microseconds=1)


def to_micros(ts: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds."""
    return F.call_function("div", as_column(ts) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(epoch_us: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(epoch_us)


def micros_to_date(epoch_us: ColumnOrName) -> Column:
    """Convert epoch microseconds to a date."""
    return from_micros(epoch_us).cast("date")


def floor_to(value: ColumnOrName, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(width))


def ceil_to(value: ColumnOrName, width: int) -> Column:
    """Round the integer ``value`` up to a multiple of ``width``."""
    return floor_to(as_column(value) + (width - 1), width)
