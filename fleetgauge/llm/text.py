"""Utilities for running vectorised NumPy code over a text column in size-bounded blocks."""

import pickle
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2**20
BLOCK_ROWS = 4096


def byte_set(characters: str) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the bytes of the given ASCII ``characters``."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


# Tokenisation masks: a word is either delimited by ASCII whitespace, or a run of ASCII alphanumerics and non-ASCII bytes.
NOT_BLANK = ~byte_set(string.whitespace)
ALPHANUMERIC = byte_set(string.ascii_letters + string.digits) | (np.arange(256) >= 128)


def text_or_empty(col_name: str) -> Column:
    """Return column ``col_name`` as valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the given ``fields`` of ``struct`` (all by default) as columns. The struct is evaluated once."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    fields = fields or df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def iter_block_slices(
    values: pa.Array, size: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield slices of a string or list array with about ``size`` bytes or elements and at most ``max_rows`` rows."""
    length_fn = (
        pc.binary_length if values.type.num_fields == 0 else pc.list_value_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop_by_size = (
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + size
                )
            )
            + 1
        )
        stop = min(stop_by_size, start + max_rows, len(values))
        yield slice(start, stop)
        start = stop


def block_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *args,
    size: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func(block, *args)`` on blocks of about ``size`` bytes.

    ``args`` is broadcast, so the caller is responsible for bounding its size.
    """
    broadcast_args = spark.sparkContext.broadcast(cloudpickle.dumps(args))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func_args = pickle.loads(broadcast_args.value)
        for batch in batches:
            for block in iter_block_slices(batch, size):
                yield func(batch[block], *func_args)

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_lists(values, lengths) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive segments of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_struct(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, stop)``, returning the range index and value of every element."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of the text boundaries."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, in order, ASCII-lowercased and dictionary-encoded."""

    distinct: pa.Array
    slots: np.ndarray  # index of each word in `distinct`
    starts: np.ndarray  # byte offset of each word within the block
    stops: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray) -> "Words":
        """Tokenise ``texts`` into runs of ``word_bytes``, a mask that must include all non-ASCII bytes."""
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        in_word = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(stops - starts)),
            pa.py_buffer(data[in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            starts,
            stops,
            word_counts,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def count_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (key, value) pairs and their counts. Values must be below 2**40."""
    pairs, counts = np.unique(keys.astype(np.int64) << 40 | values, return_counts=True)
    return pairs >> 40, pairs & (2**40 - 1), counts
