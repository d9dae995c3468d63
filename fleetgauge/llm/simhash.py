"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002).

Text is ASCII-lowercased, tokenised on ASCII whitespace and split into overlapping shingles of
``shingle_words`` words; a shorter text forms a single shingle. A fingerprint bit is set if it is set in
more than half of the shingles' XXH64 hashes, counting duplicates; ties resolve to 0. Null texts and
texts with no words get fingerprint 0 and are matched like any other.

Fingerprints are deduplicated before the trie join, so the join's cost does not depend on the
number of exact duplicates.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.groups import (
    mark_group_representatives,
    row_key,
    select_representative_rows,
)
from fleetgauge.llm.hamming import find_spanning_edges
from fleetgauge.llm.text import block_udf, text_or_empty
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import salted_join
from fleetgauge.workspace import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``group``, the minimum fingerprint in its connected component."""
    fingerprint = block_udf(
        docs.sparkSession, _compute_fingerprints, "long", shingle_words
    )(text_or_empty(text_col))
    rows = docs.select(id_col, row_key(id_col, text_col), fingerprint, F.lit(1))
    rows = materialise(rows.toDF("id", "row_key", "fingerprint", "repeats"))
    fingerprint_counts = materialise(
        rows.groupBy("fingerprint").agg(F.count("*").alias("row_count"))
    )
    components = connected_components(
        find_spanning_edges(fingerprint_counts, max_distance), "left", "right"
    )
    joined = salted_join(
        rows,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
        counts=fingerprint_counts,
    )
    return materialise(
        joined.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum id in the row's connected component. Sharing an id does not connect two rows.
    """
    members = mark_group_representatives(
        _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    )
    result = members.select("id", "fingerprint", "first_id", "group_size")
    return result.toDF(id_col, "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum id, per :func:`find_near_duplicates` component."""
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    return select_representative_rows(docs, members, row_key(id_col, text_col))
