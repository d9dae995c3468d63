"""Exact word id encoding for a corpus whose vocabulary is too large for a single machine.

Text is split on ASCII whitespace, A-Z is lowercased, and each document gets one end token. The
vocabulary is hash-partitioned by word. Each block of documents deduplicates its words and sends one
lookup request per shard, so frequent words cause no skew: every word costs one lookup per block.
"""

import math
import secrets
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.ngram.storage import memory_map_file, pack, unpack, write_file
from fleetgauge.llm.text import (
    NOT_BLANK,
    Words,
    as_lists,
    iter_block_slices,
    lengths_to_offsets,
    text_or_empty,
)
from fleetgauge.sources.tables import create_table
from fleetgauge.workspace import releasing_shuffles, new_scratch_path

TOKENS_PER_SHARD = 1_000_000
MAX_SHARDS = 2**18
UNKNOWN_ID = 0

# Words are never empty, so the end token cannot collide with one.
_END_TOKEN = ""
_MIN_SHARDS = 16
_BLOCK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Metadata for a sharded vocabulary: its location, shard layout, and total and distinct token counts."""

    folder: str
    shards: int
    tokens_per_shard: int
    tokens: int
    distinct: int

    def shard_path(self, shard_id: int) -> str:
        """Return the path of a shard's file, which lists its words by descending frequency."""
        return f"{self.folder}/vocabulary/{shard_id:06d}.arrow"

    def lane(self, n_tokens: int) -> Column:
        """Return a per-block salt column, so each (shard, lane) group covers about ``tokens_per_shard`` tokens."""
        n_lanes = max(round(n_tokens / (self.shards * self.tokens_per_shard)), 1)
        return F.pmod(F.xxhash64("block"), F.lit(n_lanes)).alias("lane")


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block's rows, distinct tokens, per-token indices into them, and token count per document.

    A document's end token is stored before its words, where it also serves as the initial context.
    """
    for batch in batches:
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES, len(batch)):
            words = Words.of(batch["text"][block], NOT_BLANK)
            token_indices = np.insert(
                words.slots,
                lengths_to_offsets(words.per_text)[:-1],
                len(words.distinct),
            )
            yield batch[block], pa.concat_arrays(
                [words.distinct, pa.array([_END_TOKEN])]
            ), token_indices, words.per_text + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, distinct_tokens, token_indices, _ in _tokenise_batches(batches):
        yield pa.record_batch(
            {"word": distinct_tokens, "uses": np.bincount(token_indices)}
        )


def build_vocabulary(
    docs: DataFrame,
    output_dir: str,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    text_col: str = "text",
) -> Vocabulary:
    """Build a sharded vocabulary of ``docs`` in ``output_dir``, which must be new and accessible to all executors.

    ``tokens_per_shard`` controls task memory, here and in training, at about 150 bytes per token. It
    does not affect scores, and is increased as needed to stay within ``MAX_SHARDS``. A null or empty
    text counts as a single end token.
    """
    spark = docs.sparkSession
    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        _count_tokens, "word string, uses long"
    )
    with releasing_shuffles(spark):
        counts = create_table(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
            f"{output_dir}/word_counts",
        )
    ((n_tokens, n_distinct),) = counts.select(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")
    ).collect()
    tokens_per_shard = max(tokens_per_shard, math.ceil(n_tokens / MAX_SHARDS))
    n_shards = max(math.ceil(n_tokens / tokens_per_shard), _MIN_SHARDS)
    vocabulary = Vocabulary(
        output_dir, n_shards, tokens_per_shard, n_tokens, n_distinct
    )

    def write_shard(shard_key: pa.Table, word_counts: pa.Table) -> pa.Table:
        ranked = word_counts.sort_by([("uses", "descending"), ("word", "ascending")])
        write_file(
            ranked.select(["word"]),
            vocabulary.shard_path(shard_key["shard"][0].as_py()),
        )
        return shard_key

    by_shard = counts.withColumn(
        "shard", F.crc32(F.col("word").cast("binary")) % n_shards
    ).groupBy("shard")
    with releasing_shuffles(spark):
        spark.range(n_shards).toDF("shard").groupBy("shard").cogroup(
            by_shard
        ).applyInArrow(write_shard, "shard long").count()
    return vocabulary


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int, first_block_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of distinct words per block and shard. One row per block also holds the block's payload."""
    first_block_id += TaskContext.get().partitionId() << 24
    for block_id, (rows, distinct_tokens, token_indices, lengths) in enumerate(
        _tokenise_batches(batches), first_block_id
    ):
        token_bytes = distinct_tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_shards = np.fromiter(map(zlib.crc32, token_bytes), np.int64) % n_shards
        sort_order = np.lexsort([-np.bincount(token_indices), token_shards])
        shard_ids, request_sizes = np.unique(token_shards, return_counts=True)
        payload_indices = pa.array(
            np.zeros_like(shard_ids),
            mask=np.arange(len(shard_ids)) != len(token_indices) % len(shard_ids),
        )
        yield pa.record_batch(
            {
                "block": np.full(len(shard_ids), block_id),
                "shard": shard_ids,
                "words": as_lists(distinct_tokens.take(sort_order), request_sizes),
                "ids": as_lists(rows["id"], [len(rows)]).take(payload_indices),
                "lengths": as_lists(lengths, [len(rows)]).take(payload_indices),
                "slots": pa.array([pack([np.argsort(sort_order)[token_indices]])]).take(
                    payload_indices
                ),
            }
        )


def _lookup_word_ids(requests: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """Replace words with ids. Ids are assigned round-robin across shards, so frequent words get small ids."""
    shard_id = requests["shard"][0].as_py()
    words = requests["words"].combine_chunks()
    ranks = pc.index_in(
        words.flatten(),
        memory_map_file(vocabulary.shard_path(shard_id))["word"].combine_chunks(),
    )
    ranks = ranks.fill_null(-1).to_numpy().astype(np.int64)
    word_ids = np.where(ranks < 0, UNKNOWN_ID, 1 + ranks * vocabulary.shards + shard_id)
    packed = [
        pack([ids])
        for ids in np.split(word_ids, np.cumsum(words.value_lengths().to_numpy())[:-1])
    ]
    return requests.drop_columns(["words", "lane"]).append_column(
        "word_ids", pa.array(packed)
    )


def _assemble_block(responses: pa.Table) -> pa.Table:
    word_ids = np.hstack(
        [
            unpack(packed)[0]
            for packed in responses.sort_by("shard")["word_ids"].to_pylist()
        ]
    )
    distinct_ids, inverse = np.unique(word_ids, return_inverse=True)
    block = responses.filter(responses["slots"].is_valid())
    token_indices = inverse[unpack(block["slots"][0].as_py())[0]]
    packed_columns = {
        "slots": [pack([token_indices])],
        "word_ids": [pack([np.diff(distinct_ids, prepend=0)])],
    }
    return pa.table(
        {
            **{name: block[name] for name in ("block", "ids", "lengths")},
            **packed_columns,
        }
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Store ``docs`` as blocks of word ids, about two bytes per token. Results of separate calls can be unioned.

    Each block has its documents' ``ids`` and token ``lengths``; :func:`decode_block_tokens` decodes the rest.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    ((estimated_tokens,),) = texts.select(
        F.coalesce(F.sum(1 + F.octet_length("text") / 6), F.lit(0))
    ).collect()
    payload_schema = f"ids array<{texts.schema['id'].dataType.simpleString()}>, lengths array<long>, slots binary"
    first_block_id = secrets.randbits(62)
    # Sort so a retried task produces identical blocks, as other rows of those blocks may already be shuffled.
    requests = texts.sortWithinPartitions("id", "text").mapInArrow(
        lambda batches: _build_lookup_requests(
            batches, vocabulary.shards, first_block_id
        ),
        f"block long, shard long, words array<string>, {payload_schema}",
    )
    by_shard = requests.select("*", vocabulary.lane(estimated_tokens)).groupBy(
        "shard", "lane"
    )
    responses = by_shard.applyInArrow(
        lambda group: _lookup_word_ids(group, vocabulary),
        f"block long, shard long, {payload_schema}, word_ids binary",
    )
    blocks = responses.groupBy("block").applyInArrow(
        _assemble_block, f"block long, {payload_schema}, word_ids binary"
    )
    with releasing_shuffles(spark):
        return create_table(blocks, new_scratch_path(spark, "word-ids"))


def decode_block_tokens(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a stored block's sorted distinct word ids and each token's index into them."""
    return np.cumsum(unpack(block["word_ids"])[0]), unpack(block["slots"])[0].astype(
        np.int32
    )
