"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Toxic text often mentions an identity group, so a naive classifier learns to treat the mention as toxic.
To reduce this bias, each labelled text with identity terms is paired with counterfactuals that use other
or neutral terms, and the loss penalises any logit difference. This shifts weight to the abusive terms.

The model is a sparse logistic regression on term frequencies, where a *term* is a whole word or a
prefix stem shared by inflected forms. Spark counts all terms in the sample and selects the most predictive.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.boosting import sigmoid
from fleetgauge.llm.examples import sample_labelled_texts
from fleetgauge.llm.text import (
    ALPHANUMERIC,
    Words,
    as_lists,
    as_struct,
    block_udf,
    iter_block_slices,
    count_pairs,
    text_or_empty,
)

MAX_ROWS = 30_000
MAX_TERMS = 2_000
THRESHOLD = 0.5

# Sets of interchangeable identity terms. The first entry in each set is the neutral replacement.
IDENTITY_TERMS = (
    (
        "ordinary",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "neighbours",
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "local",
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "residents",
        "africans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "latinos",
        "mexicans",
        "refugees",
    ),
    (
        "typical",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "transgender",
    ),
    ("person", "boy", "girl", "man", "woman"),
    ("people", "boys", "girls", "men", "women"),
    ("average", "autistic", "blind", "deaf", "disabled", "elderly"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_TYPOGRAPHIC_MARKS = "«»‘’‚“”„¡¿…–— "
_NUM_IDENTITY_SWAPS = 3
_TRAINING_STEPS = 500
_VECTOR_SCHEMA = "array<struct<feature: int, value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary and weights: one weight per term, then the text-length weight, then the bias. Stems end in ``*``."""

    terms: pa.Array
    weights: np.ndarray


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return variants of ``text`` with identity terms swapped for neutral and other terms, or ``[]`` if it has none."""
    term_lookup = {
        term: (terms, term_idx)
        for terms in identity_terms
        for term_idx, term in enumerate(terms)
        if term_idx
    }
    tokens = re.split(r"([^\W_]+)", text)
    mentions = [
        (token_idx, *term_lookup[word])
        for token_idx, word in enumerate(map(str.lower, tokens))
        if word in term_lookup
    ]
    if not mentions:
        return []
    variants, seed = [], zlib.crc32(text.encode())
    for swap_idx in range(_NUM_IDENTITY_SWAPS + 1):
        for token_idx, terms, term_idx in mentions:
            alternatives = [*terms[1:term_idx], *terms[term_idx + 1 :]]
            tokens[token_idx] = (
                alternatives[(seed + swap_idx) % len(alternatives)]
                if swap_idx and alternatives
                else terms[0]
            )
        variants.append("".join(tokens))
    return variants


def _extract_terms(words: Words) -> pa.Array:
    """Return the distinct words followed by their stems of each length, with null where a word is too short."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.distinct), _TYPOGRAPHIC_MARKS)
    lengths = pc.utf8_length(normalised)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalised, 0, size), "*", ""
        )
        for size in _STEM_LENGTHS
    ]
    valid_stems = [
        pc.if_else(pc.greater_equal(lengths, size), stem, None)
        for size, stem in zip(_STEM_LENGTHS, stems)
    ]
    return pa.concat_arrays([normalised, *valid_stems])


def _compute_term_frequencies(
    words: Words, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, count) arrays. ``term_ids`` aligns with :func:`_extract_terms`; nulls are skipped."""
    term_ids = term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    has_term = (term_ids >= 0).any(axis=0)[words.slots]
    matched_ids = term_ids[:, words.slots[has_term]]
    return count_pairs(
        np.broadcast_to(words.owners()[has_term], matched_ids.shape)[matched_ids >= 0],
        matched_ids[matched_ids >= 0],
    )


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, columns, values), with columns in model weight order."""
    words = Words.of(texts, ALPHANUMERIC)
    text_indices, term_ids, counts = _compute_term_frequencies(
        words, pc.index_in(_extract_terms(words), terms)
    )
    all_rows = np.arange(len(texts))
    return (
        np.concatenate([text_indices, all_rows, all_rows]),
        np.concatenate(
            [
                term_ids,
                np.full_like(all_rows, len(terms)),
                np.full_like(all_rows, len(terms) + 1),
            ]
        ),
        np.concatenate(
            [
                np.log2(1 + counts),
                np.log((1 + words.per_text) / 256),
                np.ones(len(texts)),
            ]
        ),
    )


def _build_feature_vectors(texts: pa.Array, terms: pa.Array) -> pa.Array:
    text_indices, feature_ids, values = _extract_features(texts, terms)
    order = np.argsort(text_indices, kind="stable")
    return as_lists(
        as_struct(feature=feature_ids[order].astype(np.int32), value=values[order]),
        np.bincount(text_indices),
    )


def _build_training_examples(
    texts: pa.Array, terms: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> pa.Array:
    """Return each text's feature ``vector`` and the vectors of its counterfactuals as ``swapped``."""
    variants_per_text = [
        generate_counterfactuals(text, identity_terms) for text in texts.to_pylist()
    ]
    swapped = _build_feature_vectors(
        pa.array(
            [text for variants in variants_per_text for text in variants], pa.string()
        ),
        terms,
    )
    return as_struct(
        vector=_build_feature_vectors(texts, terms),
        swapped=as_lists(swapped, [len(variants) for variants in variants_per_text]),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], 2 * 2**20):
            words = Words.of(batch["text"][block], ALPHANUMERIC)
            encoded = _extract_terms(words).dictionary_encode()
            text_indices, term_ids, _ = _compute_term_frequencies(
                words, encoded.indices
            )
            toxic_counts = np.bincount(
                term_ids, batch["label"][block].to_numpy()[text_indices]
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "texts": np.bincount(term_ids),
                    "toxic": toxic_counts,
                }
            )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the top ``max_terms`` terms by z-score among those whose toxicity rate exceeds the base rate."""
    ((base_rate,),) = sample.select(F.coalesce(F.avg("label"), F.lit(0.0))).collect()
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, texts long, toxic double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    z_score = (F.col("toxic") - base_rate * F.col("texts")) / F.sqrt("texts")
    top_terms = (
        totals.filter((F.col("texts") > 1) & (z_score > 0))
        .orderBy(z_score.desc(), "term")
        .limit(max_terms)
    )
    return pa.array(sorted(row["term"] for row in top_terms.collect()), pa.string())


class _SparseMatrix:
    """A sparse matrix in COO format, built from one list of (feature, value) pairs per row."""

    def __init__(self, vectors: pa.Array, width: int):
        self._shape = len(vectors), width
        self._rows = np.repeat(
            np.arange(len(vectors)), vectors.value_lengths().to_numpy()
        )
        self._columns, self._values = (
            field.to_numpy() for field in vectors.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * row_weights[self._rows], self._shape[1]
        )


def _minimise_loss(
    examples: pa.Table, width: int, pairing: float, l1: float, l2: float
) -> np.ndarray:
    """Run proximal Adam on the logistic loss, the squared logit differences and an elastic net on the term weights."""
    labels = examples["label"].to_numpy()
    vectors = examples["vector"].combine_chunks()
    variants = examples["swapped"].combine_chunks()
    original_indices = np.repeat(
        np.arange(len(labels)), variants.value_lengths().to_numpy()
    )
    x_original = _SparseMatrix(vectors, width)
    x_swapped = _SparseMatrix(variants.flatten(), width)
    is_term = np.arange(width) < width - 2
    weights, first_moment, second_moment = np.zeros((3, width))
    weights[-1] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 2))
    for step in range(1, _TRAINING_STEPS + 1):
        logits = x_original.times(weights)
        pairing_grad = (
            2
            * pairing
            / (_NUM_IDENTITY_SWAPS + 1)
            * (x_swapped.times(weights) - logits[original_indices])
        )
        logit_grad = (
            sigmoid(logits)
            - labels
            - np.bincount(original_indices, pairing_grad, len(labels))
        )
        grad = (
            x_original.transposed_times(logit_grad)
            + x_swapped.transposed_times(pairing_grad)
            + l2 * is_term * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        step_size = (
            0.3
            * (1 - (step - 1) / _TRAINING_STEPS)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + l1 + 1e-8)
        )
        weights = weights - step_size * first_moment
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * l1 * is_term, 0
        )
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_ROWS,
    max_terms: int = MAX_TERMS,
    pairing: float = 1.0,
    l1: float = 0.3,
    l2: float = 0.03,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a classifier for ``label_col`` (1 = toxic, 0 = not) on a sample of at most ``max_rows`` labelled documents.

    ``pairing`` is the weight of the counterfactual penalty; 0 disables it. Only the sample's feature vectors,
    limited to ``max_terms`` terms, are collected to the driver. See :func:`sample_labelled_texts` for how null,
    duplicate and conflicting labels are handled. With no labels, every text scores 1/3 and is classed as non-toxic.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_rows, id_col, text_col)
    terms = _select_predictive_terms(sample, max_terms)
    schema = f"vector {_VECTOR_SCHEMA}, swapped array<{_VECTOR_SCHEMA}>"
    example = block_udf(
        docs.sparkSession, _build_training_examples, schema, terms, identity_terms
    )(F.col("text"))
    examples = sample.select(
        F.xxhash64("text").alias("order"), "label", example.alias("example")
    )
    table = examples.select("order", "label", "example.*").toArrow().sort_by("order")
    return ToxicityModel(terms, _minimise_loss(table, len(terms) + 2, pairing, l1, l2))


def _predict_scores(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    text_indices, feature_ids, values = _extract_features(texts, model.terms)
    return pa.array(
        sigmoid(np.bincount(text_indices, values * model.weights[feature_ids]))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the toxicity probability. It depends only on the text; null is scored as an empty string."""
    return docs.withColumn(
        "score",
        block_udf(docs.sparkSession, _predict_scores, "double", model)(
            text_or_empty(text_col)
        ),
    )
