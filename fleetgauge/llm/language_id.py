"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit TF-IDF vector of its hashed character 1-, 2- and 3-grams. Spherical
k-means fits a few centroids per language, because a single mean would blur its scripts and registers.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if
its distance exceeds that of nearly all training texts of the same language and similar length.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.examples import hash_to_unit_interval
from fleetgauge.llm.text import (
    as_lists,
    as_struct,
    block_udf,
    iter_block_slices,
    lengths_to_offsets,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
SAMPLE_ROWS = 2_000
CENTROIDS = 4
MAX_MODEL_BYTES = 256 * 2**20

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 2**18
_K_MEANS_PASSES = 8
_DISTANCE_STEPS = 200
_MIN_TEXTS_FOR_RADIUS = 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters learned by :func:`fit_languages`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray  # indexed by bucket, language and cluster
    radii: (
        np.ndarray
    )  # maximum accepted cosine distance, indexed by language and size band


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hash buckets, their counts, and per-text offsets. A text without letters has no buckets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = [len(text) for text in padded]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lowercase_map = np.zeros(codepoints.max() + 1, np.uint32)
    is_letter = np.zeros(codepoints.max() + 1, bool)
    for codepoint in np.flatnonzero(np.bincount(codepoints)):
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            lowercase_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(
        is_letter[codepoints], lengths_to_offsets(lengths)[:-1]
    )
    codepoints = lowercase_map[codepoints] * np.repeat(has_letter, lengths)

    key_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    in_word = codepoints > 0
    hashes = np.ones(len(codepoints), np.uint32)
    keys = []
    for char_offset, ngram_mask in enumerate(
        [in_word, in_word[:-1] | in_word[1:], in_word[1:-1]]
    ):
        hashes = hashes[: len(ngram_mask)]
        hashes = ((hashes ^ hashes >> 15) + codepoints[char_offset:]) * _MULTIPLIER
        keys.append(
            (key_prefixes[: len(hashes)] | hashes >> (32 - _BUCKET_BITS))[ngram_mask]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(
        keys >> _BUCKET_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return (keys & (_BUCKETS - 1)).astype(np.int32), counts, offsets


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse, L2-normalised TF-IDF vector for each text, as (buckets, weights)."""
    buckets, counts, offsets = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    spans = map(slice, offsets[:-1], offsets[1:])
    return [
        (buckets[span], weights[span] / np.linalg.norm(weights[span])) for span in spans
    ]


def _compute_cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the total document count.
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
                doc_freqs += np.bincount(
                    _count_ngrams(batch["text"][block])[0], minlength=len(doc_freqs)
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Return unit-norm centroids indexed by bucket and cluster. An empty cluster's centroid is all zeros."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_K_MEANS_PASSES):
        centroids = np.zeros((_BUCKETS, num_clusters), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            centroids[buckets, cluster] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1e-12)
        assignments = _compute_cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


def _fit_centroids(
    examples: DataFrame,
    text_counts: dict[str, int],
    idf: np.ndarray,
    num_clusters: int,
    sample_rows: int,
):
    def fit_group(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][:sample_rows].combine_chunks()
        vectors = [
            vector
            for block in iter_block_slices(texts, _BLOCK_BYTES)
            for vector in _compute_tfidf_vectors(texts[block], idf)
        ]
        flat_centroids = _fit_k_means(vectors, num_clusters).ravel()
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": as_lists(flat_centroids, [len(flat_centroids)]),
            }
        )

    language_text_count = F.map_from_arrays(
        F.lit(list(text_counts)), F.lit(list(text_counts.values()))
    )[F.col("lang")]
    sample = examples.withColumn("draw", hash_to_unit_interval("text")).filter(
        F.col("draw") * language_text_count < sample_rows
    )
    fitted = (
        sample.distinct()
        .groupBy("lang")
        .applyInArrow(fit_group, "lang string, centroids array<float>")
        .toArrow()
    )
    centroids = np.zeros((_BUCKETS, len(text_counts), num_clusters), np.float32)
    for language, language_centroids in zip(
        fitted["lang"].to_pylist(), fitted["centroids"]
    ):
        centroids[:, list(text_counts).index(language)] = (
            language_centroids.values.to_numpy().reshape(_BUCKETS, num_clusters)
        )
    return centroids


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    vectors = _compute_tfidf_vectors(texts, profiles.idf)
    # Short texts are far from every centroid, so each doubling of the distinct n-gram count has its own radius.
    band = np.array([len(buckets).bit_length() for buckets, _ in vectors], np.int32)
    similarities = _compute_cosine_similarities(
        vectors, profiles.centroids.reshape(_BUCKETS, -1)
    )
    nearest = similarities.argmax(axis=1) // profiles.centroids.shape[2]
    score = similarities.max(axis=1).astype(float).clip(0, 1)
    return as_struct(
        nearest=pa.array(
            np.where(
                band > 0, np.array(profiles.languages, object)[nearest], UNDETERMINED
            ),
            pa.string(),
        ),
        score=score,
        rejected=(score == 0) | (1 - score > profiles.radii[nearest, band]),
        band=band,
    )


def _build_prediction_column(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> Column:
    schema = "nearest string, score double, rejected boolean, band int"
    return block_udf(
        docs.sparkSession, _predict_languages, schema, profiles, size=_BLOCK_BYTES
    )(text_or_empty(text_col))


def _compute_radii(
    examples: DataFrame, profiles: LanguageProfiles, coverage: float, margin: float
) -> np.ndarray:
    correct_predictions = with_struct_fields(
        examples, _build_prediction_column(examples, profiles, "text")
    ).filter("nearest = lang")
    bin_counts = correct_predictions.groupBy(
        "lang", "band", F.ceil((1 - F.col("score")) * _DISTANCE_STEPS)
    ).count()
    histograms = np.zeros((*profiles.radii.shape, _DISTANCE_STEPS + 1))
    for language, band, distance_bin, count in bin_counts.collect():
        histograms[profiles.languages.index(language), band, distance_bin] = count
    cumulative_counts = histograms.cumsum(axis=2)
    radii = (cumulative_counts >= coverage * cumulative_counts[..., -1:]).argmax(
        axis=2
    ) / _DISTANCE_STEPS + margin
    # A band with too few texts falls back to the wider radius of the next shorter band.
    for band in range(radii.shape[1]):
        is_sparse = cumulative_counts[:, band, -1] < _MIN_TEXTS_FOR_RADIUS
        radii[is_sparse, band] = radii[is_sparse, band - 1] if band else 1
    return radii


def fit_languages(
    docs: DataFrame,
    centroids: int = CENTROIDS,
    sample_rows: int = SAMPLE_ROWS,
    coverage: float = 0.99,
    margin: float = 0.05,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageProfiles:
    """Fit language profiles on the rows with a language label. Duplicate rows are counted separately.

    The IDF and radii use all labelled rows: a radius is the ``coverage`` quantile of a language's
    distances, plus ``margin``. Only the centroids are fitted on a sample, capped at ``sample_rows``
    distinct texts per language. With no labelled rows, every text is classified as undetermined.
    """
    examples = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    examples = examples.filter(F.col("lang").isNotNull())
    max_languages = MAX_MODEL_BYTES // (4 * _BUCKETS * centroids)
    distinct_counts = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(
        distinct_counts.orderBy("lang").limit(max_languages + 1).collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages of {centroids} centroids each are too much to broadcast"
        )
    default_radii = np.ones((max(len(text_counts), 1), _BUCKET_BITS + 2))
    if not text_counts:
        return LanguageProfiles(
            (UNDETERMINED,),
            np.ones(_BUCKETS),
            np.zeros((_BUCKETS, 1, 1)),
            default_radii,
        )
    idf = _compute_idf(examples)
    profiles = LanguageProfiles(
        tuple(text_counts),
        idf,
        _fit_centroids(examples, text_counts, idf, centroids, sample_rows),
        default_radii,
    )
    return replace(profiles, radii=_compute_radii(examples, profiles, coverage, margin))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add the ``nearest`` language, its cosine similarity ``score``, ``rejected``, and ``language`` (``und`` if rejected).

    A null text or one without letters gets ``und`` as ``nearest``, scores zero and is rejected. Ties go
    to the language that sorts first. Predictions depend only on the text column.
    """
    predictions = with_struct_fields(
        docs,
        _build_prediction_column(docs, profiles, text_col),
        ["nearest", "score", "rejected"],
    )
    return predictions.withColumn(
        "language", F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    )
