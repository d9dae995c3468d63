"""Benchmark decontamination: detect and remove n-gram overlap between a corpus and benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is
a fixed-length word n-gram of an item; a shorter item is a single window, and an item without words has
none. Window hashes are broadcast and probed at every position of every document. Each match is then
verified word by word, so hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.text import (
    ALPHANUMERIC,
    Words,
    as_lists,
    as_struct,
    block_udf,
    iter_block_slices,
    count_pairs,
    expand_ranges,
    lengths_to_offsets,
    get_bytes_and_offsets,
    text_or_empty,
    with_struct_fields,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialise

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_BYTES = 16 * 2**20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def _iter_window_hashes(
    codes: np.ndarray, word_counts: np.ndarray, longest: int
) -> Iterator[tuple]:
    """Yield ``(length, starts, hashes)`` for windows of in-vocabulary words, for each length up to ``longest``."""
    text_ends = np.repeat(np.cumsum(word_counts), word_counts)
    starts = np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for length in range(1, longest + 1):
        last_codes = codes.take(starts + length - 1, mode="clip")
        is_valid = (starts + length <= text_ends[starts]) & (last_codes > 0)
        starts = starts[is_valid]
        hashes = (
            hashes[is_valid] + last_codes[is_valid].astype(np.uint64)
        ) * _MULTIPLIER
        yield length, starts, hashes


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
):
    return np.logical_and.reduce(
        [left[left_starts + i] == right[right_starts + i] for i in range(length)]
    )


@dataclass(frozen=True)
class _WindowSet:
    """An inverted index from windows of one length, sorted by hash, to the items that contain them."""

    hashes: np.ndarray
    starts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    vocabulary: dict[
        str, int
    ]  # Codes start at 1; 0 is reserved for out-of-vocabulary words
    codes: np.ndarray
    item_ids: pa.Array
    windows: dict[int, _WindowSet]


def _build_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    codes, item_idx = words.slots + 1, words.owners()
    window_lengths = np.minimum(words.per_text, window)[item_idx]
    windows = {}
    for length, starts, hashes in _iter_window_hashes(codes, words.per_text, window):
        order = np.flatnonzero(window_lengths[starts] == length)
        if len(order):
            order = order[np.argsort(hashes[order])]
            starts = starts[order].astype(np.int32)
            hashes = hashes[order]
            first_idx = np.flatnonzero(
                np.append(
                    True, ~_windows_equal(codes, starts[1:], codes, starts[:-1], length)
                )
            )
            item_offsets = np.append(first_idx, len(starts)).astype(np.int32)
            windows[length] = _WindowSet(
                hashes[first_idx],
                starts[first_idx],
                item_offsets,
                item_idx[starts].astype(np.int32),
            )
    vocabulary = {word: code for code, word in enumerate(words.distinct.to_pylist(), 1)}
    return _BenchmarkIndex(
        vocabulary, codes, items["item_id"].combine_chunks(), windows
    )


def _scan(texts: pa.Array, index: _BenchmarkIndex) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    codes = np.array(
        [index.vocabulary.get(word, 0) for word in words.distinct.to_pylist()], np.int32
    )[words.slots]
    word_to_text = words.owners()
    is_hit = np.zeros(len(codes), bool)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for length, starts, hashes in _iter_window_hashes(
        codes, words.per_text, max(index.windows, default=0)
    ):
        if (window_set := index.windows.get(length)) is None:
            continue
        first_idx = np.searchsorted(window_set.hashes, hashes)
        candidates = np.flatnonzero(
            window_set.hashes.take(first_idx, mode="clip") == hashes
        )
        range_idx, window_idx = expand_ranges(
            first_idx[candidates],
            np.searchsorted(window_set.hashes, hashes[candidates], "right"),
        )
        starts = starts[candidates[range_idx]]
        is_match = _windows_equal(
            codes, starts, index.codes, window_set.starts[window_idx], length
        )
        starts = starts[is_match]
        window_idx = window_idx[is_match]
        for i in range(length):
            is_hit[starts + i] = True
        text_idx, window_idx, _ = count_pairs(word_to_text[starts], window_idx)
        range_idx, postings = expand_ranges(
            window_set.item_offsets[window_idx], window_set.item_offsets[window_idx + 1]
        )
        text_item_pairs.append(
            np.stack([text_idx[range_idx], window_set.items[postings]])
        )

    text_idx, item_idx, _ = count_pairs(*np.concatenate(text_item_pairs, axis=1))
    positions = (
        np.flatnonzero(is_hit)
        - lengths_to_offsets(words.per_text)[word_to_text[is_hit]]
    )
    return as_struct(
        n_words=words.per_text,
        hit_words=as_lists(
            positions.astype(np.int32),
            np.bincount(word_to_text[is_hit], minlength=len(texts)),
        ),
        item_ids=as_lists(
            index.item_ids.take(item_idx), np.bincount(text_idx, minlength=len(texts))
        ),
    )


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards that each hold at most ``max_bytes`` bytes or a single item."""
    total_bytes = F.sum(
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 16
    )
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_stats = (
            items.groupBy(shard_id.alias("part"))
            .agg(total_bytes, F.count("*"))
            .collect()
        )
        if all(size <= max_bytes or count == 1 for _, size, count in shard_stats):
            return [items.filter(shard_id == row["part"]) for row in shard_stats] or [
                items
            ]
        n_shards *= 2


def _merged(name: str) -> Column:
    return F.concat(F.col("hits")[name], F.coalesce(name, F.array())).alias(name)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``n_words`` (word count), ``hit_words`` (zero-based positions of words in a matching window),
    ``item_ids`` (matched items, sorted as strings) and ``contaminated`` (true if there are hits and they
    cover at least ``percent`` percent of the words). Null or empty text has no words and is clean.
    Duplicate items count once, and items with a null id produce hits but are omitted from ``item_ids``.
    Duplicate documents are preserved.

    The corpus is scanned once, without a shuffle. A benchmark larger than ``broadcast_bytes``
    is split into shards, which takes one scan per shard and gives the same result.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    final_shard, *other_shards = _split_by_size(materialise(items), broadcast_bytes)
    digest = F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")

    def build_hits_col(shard: DataFrame) -> Column:
        index = _build_index(shard.toArrow(), window)
        return block_udf(spark, _scan, _HITS_SCHEMA, index)(
            text_or_empty(text_col)
        ).alias("hits")

    def find_matching_texts(shard: DataFrame) -> DataFrame:
        hits = docs.select(digest, build_hits_col(shard)).select(
            "digest", "hits.hit_words", "hits.item_ids"
        )
        return materialise(
            hits.filter(F.size("hit_words") > 0).dropDuplicates(["digest"])
        )

    if other_shards:
        grouped = reduce(
            DataFrame.union, map(find_matching_texts, other_shards)
        ).groupBy("digest")
        other_hits = grouped.agg(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("hit_words", "item_ids")
            ]
        )
        scanned = docs.drop("n_words", "hit_words", "item_ids").select(
            F.struct("*").alias("row"), digest, build_hits_col(final_shard)
        )
        joined = lookup(scanned, materialise(other_hits), ["digest"], "left")
        annotated = joined.select(
            "row.*", "hits.n_words", _merged("hit_words"), _merged("item_ids")
        )
    else:
        annotated = with_struct_fields(docs, build_hits_col(final_shard))
    deduped_cols = {
        name: F.sort_array(F.array_distinct(F.array_compact(name)))
        for name in ("hit_words", "item_ids")
    }
    n_hits = F.size("hit_words").cast("long")
    is_contaminated = (n_hits > 0) & (100 * n_hits >= percent * F.col("n_words"))
    return annotated.withColumns(deduped_cols).withColumn(
        "contaminated", is_contaminated
    )


def _flag_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, text_col: str, options: dict
) -> DataFrame:
    nested_docs = docs.select(F.struct("*").alias("row"))
    return find_contamination(
        nested_docs, benchmark, text_col=f"row.{text_col}", **options
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return (
        _flag_contaminated_rows(docs, benchmark, text_col, options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    text_idx = np.repeat(np.arange(len(texts)), hit_words.value_lengths().to_numpy())
    hit_idx = (
        hit_words.flatten().to_numpy() + lengths_to_offsets(words.per_text)[text_idx]
    )
    stops = words.stops[hit_idx]
    adjacent_idx = np.flatnonzero((np.diff(hit_idx) == 1) & (np.diff(text_idx) == 0))
    stops[adjacent_idx] = words.starts[hit_idx[adjacent_idx + 1]]
    data, offsets = get_bytes_and_offsets(texts)
    _, drop_idx = expand_ranges(words.starts[hit_idx], stops)
    buffers = [
        None,
        pa.py_buffer(offsets - np.searchsorted(drop_idx, offsets)),
        pa.py_buffer(np.delete(data, drop_idx)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )


def _remove_hit_words_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, hit_words in batches:
        for block in iter_block_slices(texts):
            yield _remove_hit_words(texts[block], hit_words[block])


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return all rows of ``docs`` with matching spans removed. Texts without hits, including nulls, are unchanged."""
    has_hits = F.size("hit_words") > 0
    text = F.col("row")[text_col]
    cleaned_text = F.arrow_udf(_remove_hit_words_in_batches, "string")(
        F.when(has_hits, text_or_empty(f"row.{text_col}")).otherwise(""), "hit_words"
    )
    row = F.col("row").withField(
        text_col, F.when(has_hits, cleaned_text).otherwise(text)
    )
    return (
        _flag_contaminated_rows(docs, benchmark, text_col, options)
        .select(row.alias("row"))
        .select("row.*")
    )
