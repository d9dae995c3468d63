"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

A text that fits in one chunk is encoded without a shuffle. Longer texts are split into overlapping
chunks that tasks pre-tokenise independently. A scan that starts inside a pre-token is misaligned at
first, but matches a full-text scan from their first shared boundary onwards. Each chunk therefore
encodes the pre-tokens that end within its own byte range, and the parts are concatenated if each
starts at the boundary where the previous one ended. If not, a pre-token was longer than the overlap,
and the fallback is to reassemble the text and encode it in one pass. In both cases the token ids
are identical to those from encoding the whole text at once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.groups import row_key
from fleetgauge.llm.merges import Tokenizer
from fleetgauge.llm.text import (
    as_lists,
    as_struct,
    block_udf,
    iter_block_slices,
    lengths_to_offsets,
    text_or_empty,
)

CHUNK_BYTES = 32 * 1024
OVERLAP_BYTES = 256

_BLOCK_BYTES = 2 * 2**20
_MIN_OVERLAP_BYTES = 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PART_SCHEMA = "first long, last long, ids array<int>, rest binary"


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    return tokenizer.encode(
        [tokenizer.pattern.findall(text) for text in texts.to_pylist()]
    )


def _encode_chunks(chunks: pa.StructArray, tokenizer: Tokenizer) -> pa.Array:
    """Encode each chunk into ``ids`` between byte offsets ``first`` and ``last``, with trailing bytes in ``rest``."""
    first_offsets = []
    last_offsets = []
    chunk_pretokens = []
    remainders = []
    for window, offset, start, stop in zip(
        *(field.to_pylist() for field in chunks.flatten())
    ):
        aligned = window.lstrip(_CONTINUATION_BYTES)
        pretokens = tokenizer.pattern.findall(aligned.decode(errors="ignore"))
        boundaries = (
            offset
            + len(window)
            - len(aligned)
            + lengths_to_offsets([len(tok.encode()) for tok in pretokens])
        )
        first, last = np.searchsorted(boundaries, [start, stop], "right") - 1
        first_offsets.append(boundaries[first])
        last_offsets.append(boundaries[last])
        chunk_pretokens.append(pretokens[first:last])
        remainders.append(window[boundaries[last] - offset : stop - offset])
    return as_struct(
        first=first_offsets,
        last=last_offsets,
        ids=tokenizer.encode(chunk_pretokens),
        rest=pa.array(remainders, pa.binary()),
    )


def _encode_again(parts: pa.StructArray, tokenizer: Tokenizer) -> pa.Array:
    """Losslessly reassemble a text from its encoded parts and re-encode it in one pass."""
    start, first, _, ids, rest = parts.flatten()
    decoded_parts = zip(
        tokenizer.decode(ids).to_pylist(),
        rest.to_pylist(),
        start.to_numpy() - first.to_numpy(),
    )
    text = b"".join((body + tail)[overlap:] for body, tail, overlap in decoded_parts)
    return _encode_texts(pa.array([text.decode()]), tokenizer).flatten()


def _merge_parts(texts: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
    """Concatenate the token ids of each text's ordered parts, re-encoding if their boundaries do not align."""
    merged_ids = []
    for parts in (text.values for text in texts):
        is_aligned = parts.field("first")[1:].equals(parts.field("last")[:-1])
        merged_ids.append(
            parts.field("ids").flatten()
            if is_aligned
            else _encode_again(parts, tokenizer)
        )
    return as_lists(pa.concat_arrays(merged_ids), [len(ids) for ids in merged_ids])


def _encode_parts(
    texts: DataFrame, tokenizer: Tokenizer, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Chunk and encode each text, returning its ``id`` and the ordered array of encoded ``parts``."""

    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batches:
            for block in iter_block_slices(chunks.field("window"), _BLOCK_BYTES):
                yield _encode_chunks(chunks[block], tokenizer)

    def build_chunk(start: Column) -> Column:
        offset = F.greatest(start - overlap_bytes, F.lit(0))
        stop = F.least(start + chunk_bytes, F.length("bytes"))
        window = F.substring("bytes", offset + 1, stop + overlap_bytes - offset)
        return F.struct(
            window.alias("window"),
            offset.alias("offset"),
            start.alias("start"),
            stop.alias("stop"),
        )

    # Duplicate rows within an input partition are encoded once, then exploded back to their original count.
    key_cols = ["id", "row_key", "split"]
    keyed = texts.select(
        "id",
        row_key("id", "text"),
        F.spark_partition_id(),
        F.col("text").cast("binary"),
    )
    starts = F.sequence(F.lit(0), F.length("bytes") - 1, F.lit(chunk_bytes))
    chunks = keyed.toDF(*key_cols, "bytes").select(
        *key_cols, F.explode(F.transform(starts, build_chunk)).alias("chunk")
    )
    deduped = chunks.groupBy(*key_cols, "chunk").agg(F.count("*").alias("repeats"))
    encoded = deduped.withColumn(
        "part", F.arrow_udf(encode_chunks, _PART_SCHEMA).asNondeterministic()("chunk")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("chunk.start", "part.*")))
    grouped = encoded.groupBy(*key_cols, "repeats").agg(sorted_parts.alias("parts"))
    return grouped.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("id", "parts")


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return the id and ``token_ids`` of every row, including duplicates. Null or empty text has no tokens.

    Special token strings are encoded as ordinary text. Only texts longer than ``chunk_bytes`` are
    shuffled. ``overlap_bytes`` must exceed the lookahead of the pre-tokenisation pattern.
    ``round_trip`` adds ``decoded`` as :func:`decode` would, without a second Python worker per task.
    """
    if overlap_bytes < _MIN_OVERLAP_BYTES:
        raise ValueError(f"the overlap must be at least {_MIN_OVERLAP_BYTES} bytes")
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    is_long = F.octet_length("text") > chunk_bytes

    def apply_encoder(
        df: DataFrame, column: str, encode_fn: Callable[..., pa.Array], size: int
    ) -> DataFrame:
        def encode_block(values: pa.Array, block_tokenizer: Tokenizer) -> pa.Array:
            ids = encode_fn(values, block_tokenizer)
            return as_struct(
                token_ids=ids,
                **({"decoded": block_tokenizer.decode(ids)} if round_trip else {}),
            )

        fields = "token_ids array<int>" + (", decoded binary" if round_trip else "")
        result = block_udf(
            docs.sparkSession, encode_block, f"struct<{fields}>", tokenizer, size=size
        )(F.col(column))
        return df.select("id", result.alias("result")).select(
            F.col("id").alias(id_col), "result.*"
        )

    parts = _encode_parts(texts.filter(is_long), tokenizer, chunk_bytes, overlap_bytes)
    encoded_short = apply_encoder(
        texts.filter(~is_long), "text", _encode_texts, _BLOCK_BYTES
    )
    return encoded_short.union(
        apply_encoder(parts, "parts", _merge_parts, _BLOCK_BYTES // chunk_bytes)
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's tokens. It is null if the array is null or contains a null."""
    decode_udf = block_udf(
        encoded.sparkSession,
        lambda ids, block_tokenizer: block_tokenizer.decode(ids),
        "binary",
        tokenizer,
    )
    return encoded.withColumn("decoded", decode_udf(F.col(ids_col)))
