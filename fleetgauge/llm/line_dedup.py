"""Boilerplate removal: drop lines that appear on too many of a site's pages.

Menus, footers and notices repeat within a site, while a line that is common across the web
may well be content. Line frequency is therefore computed per host.

Only 64-bit line hashes are shuffled, pre-aggregated within each task and keyed by host and line,
which spreads a large site across partitions. Regardless of its page count, a host has at most
``1 / max_share`` times as many boilerplate lines as its mean lines per page, so they fit in one row.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.text import iter_block_slices, text_or_empty
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialise

# 10% of a site's pages is the usual threshold for template content (Gibson, Punera and Tomkins, 2005).
MAX_SHARE = 0.1
MIN_PAGES = 3

# HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
    "option|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_CONTENT = re.compile(
    r"<(?is:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))"
)
_BLOCK_TAG = re.compile(rf"</?(?i:{_BLOCK_ELEMENTS})(?:[\s/][^<>]*)?>")
_OTHER_TAG = re.compile(r"<[A-Za-z/!?][^<>]*>")
_BLANK_LINES = re.compile(r"\n\s+")


def extract_url_host(url: Column) -> Column:
    """Return the lowercased host of a URL without user info or port, or null if it has no host."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def _strip_html(page: str) -> str:
    text = _OTHER_TAG.sub("", _BLOCK_TAG.sub("\n", _HIDDEN_CONTENT.sub("", page)))
    return _BLANK_LINES.sub("\n", unescape(text)).strip()


def extract_visible_text(html: Column) -> Column:
    """Extract a page's visible text, with a line per block element and no blank lines. Nulls are preserved."""

    def strip_html_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for block in iter_block_slices(pages):
                yield pa.array(
                    [page and _strip_html(page) for page in pages[block].to_pylist()],
                    pa.string(),
                )

    return F.arrow_udf(strip_html_batches, "string")(F.make_valid_utf8(html))


def _hash_line(line: Column) -> Column:
    """Hash a line after trimming surrounding whitespace. Return null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(key: Column, keys: Column) -> Column:
    """Binary search a sorted array, since a linear scan for each line of a huge page would be quadratic."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2.0, exponent).cast("int")
        return F.when(F.get(keys, next_index) <= key, next_index).otherwise(index)

    exponents = F.sequence(F.ceil(F.log2(F.array_size(keys))), F.lit(0), F.lit(-1))
    return F.coalesce(
        F.get(keys, F.aggregate(exponents, F.lit(0), advance)) == key, F.lit(False)
    )


def _find_boilerplate_keys(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the sorted ``boilerplate`` line hashes for each ``host`` that has any."""
    # Emit a null sentinel key per page so that one aggregation counts both lines and pages.
    keys = F.array_union(
        F.transform("lines", _hash_line), F.array(F.lit(None).cast("long"))
    )
    page_keys = pages.filter(F.col("host").isNotNull()).select(
        "host", F.explode(keys).alias("key")
    )
    counts = materialise(
        page_keys.groupBy("host", "key").count().filter(F.col("count") >= min_pages)
    )
    page_counts = counts.filter("key IS NULL").select(
        "host", F.col("count").alias("pages")
    )
    line_counts = lookup(counts.filter("key IS NOT NULL"), page_counts, ["host"])
    frequent_lines = line_counts.filter(F.col("count") / F.col("pages") > max_share)
    return materialise(
        frequent_lines.groupBy("host").agg(
            F.sort_array(F.collect_list("key")).alias("boilerplate")
        )
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_share`` of their host's pages and on at least ``min_pages``.

    All rows are kept, with ``n_lines`` and ``n_dropped`` added. Lines are compared after trimming
    whitespace and counted once per page. Blank lines and lines at exactly ``max_share`` are kept. Every
    row counts as a page, including duplicates and rows without text. No lines are dropped from pages
    with a null host. A null text stays null and, like an empty text, has zero lines.
    """
    host = F.col(host_col).alias("host")
    page_lines = docs.select(
        host, F.split(text_or_empty(text_col), "\n").alias("lines")
    )
    boilerplate = _find_boilerplate_keys(page_lines, max_share, min_pages)

    rows = docs.drop("n_lines", "n_dropped").select(F.struct("*").alias("row"), host)
    text = F.col("row")[text_col]
    pages = lookup(rows, boilerplate, ["host"], "left").withColumn(
        "lines", F.split(F.make_valid_utf8(text), "\n")
    )
    hashed_lines = F.transform(
        "lines",
        lambda line: F.struct(line.alias("text"), _hash_line(line).alias("key")),
    )
    filtered_pages = pages.withColumn(
        "kept",
        F.filter(
            hashed_lines,
            lambda line: ~_sorted_array_contains(line.key, F.col("boilerplate")),
        )["text"],
    )
    with_counts = filtered_pages.select(
        F.col("row").withField(text_col, F.array_join("kept", "\n")).alias("row"),
        F.when(text != "", F.size("lines")).otherwise(0).cast("long").alias("n_lines"),
        F.when(text != "", F.size("lines") - F.size("kept"))
        .otherwise(0)
        .cast("long")
        .alias("n_dropped"),
    )
    return with_counts.select("row.*", "n_lines", "n_dropped")
