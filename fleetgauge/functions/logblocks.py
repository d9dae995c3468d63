"""Format and parse sampler log blocks: a ``[date time]`` header, then one ``name = value`` line per metric."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.times import format_to_seconds
from fleetgauge.functions.units import number_text
from fleetgauge.schemas import METRICS

NAME_WIDTH = 15

# A header must contain a valid date and time. Validating it in the regex lets a single split divide
# a file into blocks, avoiding a shuffle to match lines to their header.
_MONTH_DAY_PATTERN = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_DATE_PATTERN = rf"(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
_HEADER_PATTERN = rf"\[((?:{_DATE_PATTERN}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\]"
_LINE_END_PATTERN = r"(?=\r?\n|\z)"


def format_block(ts: ColumnOrName = "ts", metrics: Sequence[str] = METRICS) -> Column:
    """Format a sample as a log block with no trailing newline. Null metrics are omitted."""
    header = F.concat(F.lit("["), format_to_seconds(ts), F.lit("]"))
    lines = [
        F.concat(F.lit(f"  {name.ljust(NAME_WIDTH)} = "), number_text(name))
        for name in metrics
    ]
    return F.concat_ws("\n", header, *lines)


def split_blocks(log_text: ColumnOrName) -> Column:
    """Split a log before each header. Element 0 is the text before the first header, not a block."""
    return F.split(
        F.concat(F.lit("\n"), log_text),
        rf"\r?\n(?={_HEADER_PATTERN}{_LINE_END_PATTERN})",
    )


def extract_header_times(log_text: ColumnOrName) -> Column:
    """Extract the timestamps of all headers in a log."""
    matches = F.regexp_extract_all(
        F.concat(F.lit("\n"), log_text),
        F.lit(rf"\n{_HEADER_PATTERN}{_LINE_END_PATTERN}"),
        1,
    )
    return matches.cast("array<timestamp_ntz>")


def parse_block_fields(block: ColumnOrName) -> dict[str, Column]:
    """Parse ``ts`` and the nine metrics from a block, using the first well-formed line for each metric."""
    fields = {
        "ts": F.substring(block, 2, len("YYYY-MM-DD HH:MM:SS")).try_cast(
            "timestamp_ntz"
        )
    }
    for name in METRICS:
        value = F.regexp_extract(
            block, rf"\n  {name} += (-?\d+(?:\.\d+)?){_LINE_END_PATTERN}", 1
        )
        fields[name] = F.nullif(value, F.lit("")).cast("double")
    return fields
