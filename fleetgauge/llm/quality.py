"""A quality classifier using gradient-boosted trees over document-level text statistics.

The features describe structure rather than language: character distribution, word and line shape,
and repetition.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.boosting import Forest, fit_forest
from fleetgauge.llm.examples import sample_labelled_texts
from fleetgauge.llm.text import (
    NOT_BLANK,
    Words,
    as_lists,
    block_udf,
    byte_set,
    count_pairs,
    get_bytes_and_offsets,
    text_or_empty,
)

MAX_ROWS = 30_000
THRESHOLD = 0.3

_NOT_LINE_END = ~byte_set("\r\n")
_SENTENCE_END = byte_set(".!?\"'")
_PROSE_MARKS = byte_set(".,;:?'\"()-")
_SYMBOLS = byte_set(string.punctuation) & ~_PROSE_MARKS
_BYTE_CLASSES = {
    "upper_case": byte_set(string.ascii_uppercase),
    "digit": byte_set(string.digits),
    "blank": ~NOT_BLANK,
    "prose_mark": _PROSE_MARKS,
    "symbol": _SYMBOLS,
    "non_ascii": np.arange(256) >= 128,
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-document statistics keyed by name. Ratios with a zero denominator are zero."""
    n_docs = len(texts)

    def compute_ratio(
        doc_indices: np.ndarray, weights: np.ndarray | None, totals: np.ndarray
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, n_docs) / np.maximum(totals, 1)

    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(n_docs) * 256, lengths) + data, minlength=n_docs * 256
    )
    byte_freqs = byte_counts.reshape(n_docs, 256) / np.maximum(lengths, 1)[:, None]

    words = Words.of(texts, NOT_BLANK)
    word_doc_indices = words.owners()
    n_words = words.per_text
    word_lengths = words.stops - words.starts
    distinct_word_doc_indices, _, word_counts = count_pairs(
        word_doc_indices, words.slots
    )
    max_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_word_counts, distinct_word_doc_indices, word_counts)
    bigram_ends = np.flatnonzero(word_doc_indices[1:] == word_doc_indices[:-1]) + 1
    prev_words = words.slots[bigram_ends - 1].astype(np.int64)
    next_words = words.slots[bigram_ends]
    bigram_doc_indices, _, bigram_counts = count_pairs(
        word_doc_indices[bigram_ends],
        (prev_words * len(words.distinct) + next_words) % 2**40,
    )

    lines = Words.of(texts, _NOT_LINE_END)
    line_doc_indices = lines.owners()
    n_lines = lines.per_text
    distinct_line_doc_indices, _, line_counts = count_pairs(
        line_doc_indices, lines.slots
    )
    return {
        "bytes": lengths,
        "words": n_words,
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        **{
            f"{name}_bytes": byte_freqs[:, mask].sum(axis=1)
            for name, mask in _BYTE_CLASSES.items()
        },
        "mean_word_bytes": compute_ratio(word_doc_indices, word_lengths, n_words),
        "short_words": compute_ratio(word_doc_indices, word_lengths <= 3, n_words),
        "long_words": compute_ratio(word_doc_indices, word_lengths > 24, n_words),
        "words_ending_in_symbol": compute_ratio(
            word_doc_indices, _SYMBOLS[data[words.stops - 1]], n_words
        ),
        "distinct_words": compute_ratio(distinct_word_doc_indices, None, n_words),
        "commonest_word": max_word_counts / np.maximum(n_words, 1),
        "stuttered_words": compute_ratio(
            word_doc_indices[bigram_ends], prev_words == next_words, n_words
        ),
        "repeated_word_pairs": compute_ratio(
            bigram_doc_indices, bigram_counts - 1, n_words
        ),
        "words_per_line": n_words / np.maximum(n_lines, 1),
        "finished_lines": compute_ratio(
            line_doc_indices, _SENTENCE_END[data[lines.stops - 1]], n_lines
        ),
        "repeated_lines": compute_ratio(
            distinct_line_doc_indices, line_counts - 1, n_lines
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    # Round so that feature values, and hence split decisions, do not depend on the block they were computed in.
    return np.column_stack(list(compute_text_statistics(texts).values())).round(9)


def _build_feature_vectors(texts: pa.Array) -> pa.Array:
    features = _build_feature_matrix(texts)
    return as_lists(features.ravel(), np.full(len(texts), features.shape[1]))


def _predict_scores(texts: pa.Array, forest: Forest) -> pa.Array:
    return pa.array(forest.predict(_build_feature_matrix(texts)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_ROWS,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Train a classifier for ``label_col`` (1 = good, 0 = poor) on a sample of up to ``max_rows`` labelled documents.

    Features are computed on the executors, so no text is collected to the driver. See
    :func:`sample_labelled_texts` for how null, duplicate and conflicting labels are handled. With no
    labels, every document scores 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_rows, id_col, text_col)
    vector = block_udf(docs.sparkSession, _build_feature_vectors, "array<double>")(
        F.col("text")
    )
    table = (
        sample.select(
            F.xxhash64("text").alias("order"), "label", vector.alias("vector")
        )
        .toArrow()
        .sort_by("order")
    )
    n_features = len(compute_text_statistics(pa.array([""])))
    features = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return fit_forest(
        features, table["label"].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(docs: DataFrame, forest: Forest, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability of high quality. It depends only on the text; null is treated as empty."""
    return docs.withColumn(
        "score",
        block_udf(docs.sparkSession, _predict_scores, "double", forest)(
            text_or_empty(text_col)
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(
        block_udf(docs.sparkSession, _predict_scores, "double", forest)(
            text_or_empty(text_col)
        )
        >= threshold
    )
