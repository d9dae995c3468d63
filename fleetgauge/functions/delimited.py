"""Format and parse lines of the warehouse's text tables: Hive's default format, with no header or quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

DELIMITER = "\x01"
NULL_FIELD = r"\N"

# A cast alone would also accept NaN, Infinity, hexadecimal and suffixed forms such as "1d".
_NUMBER_PATTERN = r"^[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\z"


def join_fields(*fields: ColumnOrName) -> Column:
    """Join fields into a delimited line. Pass free text through :func:`sanitise_field` first."""
    null_marker = F.lit(NULL_FIELD)
    return F.concat_ws(
        DELIMITER,
        *[F.coalesce(as_column(field).cast("string"), null_marker) for field in fields],
    )


def sanitise_field(text: ColumnOrName) -> Column:
    """Replace delimiters and line breaks with spaces, since the format does not support escaping."""
    return F.regexp_replace(text, f"[{DELIMITER}\r\n]", " ")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of fields."""
    return F.split(line, DELIMITER)


def get_text_field(fields: ColumnOrName, index: int) -> Column:
    """Return a field as a string, or null if it is missing or equals the null marker."""
    return F.nullif(F.get(fields, index), F.lit(NULL_FIELD))


def get_number_field(fields: ColumnOrName, index: int) -> Column:
    """Return a field as a double, or null if it is missing or not a decimal number."""
    field = F.get(fields, index)
    return F.when(field.rlike(_NUMBER_PATTERN), field.cast("double"))
