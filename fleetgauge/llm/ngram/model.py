"""Training and scoring with interpolated absolute discounting (Ney et al., 1994).

    P(word | context) = (count - discount) / count of context + back-off * P(word | shorter context)

Unigram probabilities use add-one smoothing, with one pseudocount shared by all unknown words. Each
token starts a *path* of ``order`` words, padded with end tokens. The trie nodes on that path hold
every term the formula needs for the following tokens.

The trie is range-partitioned into slices by boundary paths (``fences``) that split the sorted n-grams
evenly. This avoids skew: a context covering a third of the corpus spans a third of the slices. Counts
for the few boundary nodes are summed across slices before smoothing. Paths are deduplicated within
each block before the shuffle.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.ngram.corpus import UNKNOWN_ID, Vocabulary, decode_block_tokens
from fleetgauge.llm.ngram.storage import memory_map_file, pack, unpack, write_file
from fleetgauge.llm.ngram.trie import (
    WEIGHTS,
    CountedLevel,
    TrieSlice,
    count_levels,
    deduplicate_paths,
    encode_levels,
)
from fleetgauge.llm.text import as_lists, iter_block_slices, lengths_to_offsets
from fleetgauge.workspace import releasing_shuffles

ORDER = 3
DISCOUNT = 0.75

_SAMPLED_PATHS_PER_SLICE = 32
_REQUEST_BYTES = 4 * 2**20
_PATHS_PER_SEARCH = 2**15
_MESSAGE_SCHEMA = "block long, slice long, paths binary"
_BOUNDARY_SCHEMA = (
    "slice long, is_last boolean, context array<long>, uses long, followers long"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only the slice bounds (``fences``, one path per slice) are held in memory and sent to tasks."""

    vocabulary: Vocabulary
    folder: str
    fences: np.ndarray

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.fences)

    def slice_path(self, slice_id: int) -> str:
        """Return the file path of a trie slice."""
        return f"{self.folder}/{slice_id:06d}.arrow"

    @classmethod
    def load(cls, model_dir: str) -> "LanguageModel":
        """Load the model that :func:`train` saved in ``model_dir``."""
        (metadata,) = memory_map_file(f"{model_dir}/model.arrow").to_pylist()
        return cls(
            Vocabulary(**metadata["vocabulary"]),
            model_dir,
            np.array(metadata["fences"], np.int64),
        )


def _iter_stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _extract_paths(
    block: dict, order: int, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word ids and the paths at ``starts`` (default: every token), as indices into those ids."""
    word_ids, token_indices = decode_block_tokens(block)
    starts = np.arange(len(token_indices)) if starts is None else starts
    remaining_tokens = (
        np.repeat(np.cumsum(block["lengths"]), block["lengths"])[starts] - starts
    )
    paths = np.array(
        [
            token_indices[np.where(step < remaining_tokens, starts + step, 0)]
            for step in range(order)
        ]
    )
    if word_ids[0] == UNKNOWN_ID:
        # Lookups stop at an unknown word, so mask later words to deduplicate these paths and avoid skewing one slice.
        for prev_words, words in zip(paths, paths[1:]):
            words[prev_words == 0] = 0
    return word_ids, paths


def _to_sort_keys(paths: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(paths.T, ">u8").view(f"S{8 * len(paths)}").ravel()


def _build_slice_messages(
    corpus: DataFrame, bounds: np.ndarray, counted: bool
) -> DataFrame:
    """Partition each block's distinct paths by slice, returning one row per non-empty (block, slice) pair."""

    def partition_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_stored_blocks(batches):
            word_ids, paths = _extract_paths(block, len(bounds))
            paths, inverse = deduplicate_paths(paths)
            paths = word_ids[paths]
            split_points = np.searchsorted(_to_sort_keys(paths), _to_sort_keys(bounds))
            rows = np.vstack([paths, np.bincount(inverse)]) if counted else paths
            parts = {
                slice_id: pack(part)
                for slice_id, part in enumerate(np.split(rows, split_points, axis=1))
                if part.size
            }
            yield pa.record_batch(
                {
                    "block": [block["block"]] * len(parts),
                    "slice": list(parts),
                    "paths": list(parts.values()),
                }
            )

    return corpus.drop("ids").mapInArrow(partition_paths, _MESSAGE_SCHEMA)


def _sample_slice_bounds(
    corpus: DataFrame, vocabulary: Vocabulary, order: int
) -> np.ndarray:
    """Sample training paths to estimate range partition bounds that split the trie evenly."""
    sample_rate = min(
        _SAMPLED_PATHS_PER_SLICE * vocabulary.shards / max(vocabulary.tokens, 1), 1
    )

    def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_stored_blocks(batches):
            n_tokens = sum(block["lengths"])
            rng = np.random.default_rng(block["lengths"])
            word_ids, paths = _extract_paths(
                block,
                order,
                rng.integers(n_tokens, size=rng.binomial(n_tokens, sample_rate)),
            )
            yield pa.record_batch(
                {
                    "path": as_lists(
                        word_ids[paths].T.ravel(), np.full(paths.shape[1], order)
                    )
                }
            )

    sample = (
        corpus.drop("ids")
        .mapInArrow(sample_paths, "path array<long>")
        .toArrow()["path"]
        .combine_chunks()
    )
    paths = sample.flatten().to_numpy().reshape(-1, order)
    # Drop the smallest bound so that the first slice, like all others, is non-empty.
    return np.unique(
        paths[np.argsort(_to_sort_keys(paths.T))][::_SAMPLED_PATHS_PER_SLICE], axis=0
    )[1:].T


def _count_slice_levels(
    messages: pa.Table, bounds: np.ndarray, only_edges: bool = False
) -> list[CountedLevel]:
    """Aggregate a slice's counts by level. With ``only_edges``, count only the subtrees of its first and last word.

    The slice's upper bound is included with a count of zero, as paths just below it share its contexts.
    """
    slice_id = messages["slice"][0].as_py()
    upper_bound = np.pad(bounds[:, slice_id : slice_id + 1], [(0, 1), (0, 0)])
    path_counts = np.hstack([*map(unpack, messages["paths"].to_pylist()), upper_bound])
    if only_edges:
        path_counts = path_counts[
            :,
            (path_counts[0] == path_counts[0].min())
            | (path_counts[0] == path_counts[0].max()),
        ]
    paths, inverse = deduplicate_paths(path_counts[:-1])
    counts = np.zeros(paths.shape[1], np.int64)
    np.add.at(counts, inverse, path_counts[-1])
    levels = count_levels(paths, counts)
    for level in levels[:-1]:
        # Avoid double counting: a child node on the upper bound is counted by the last slice it spans.
        level.followers[-1] -= upper_bound.shape[1]
    return levels


def _count_boundary_contexts(messages: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Return partial counts for a slice's first and last context of each length, which adjacent slices may share."""
    levels = _count_slice_levels(messages, bounds, only_edges=True)
    return pa.Table.from_pylist(
        [
            {
                "slice": messages["slice"][0].as_py(),
                "is_last": node == -1,
                "context": [
                    int(prefix_level.words[node])
                    for prefix_level in levels[: depth + 1]
                ],
                "uses": int(level.counts[node]),
                "followers": int(level.followers[node]),
            }
            for depth, level in enumerate(levels[:-1])
            for node in (0, -1)[: len(level.words)]
        ]
    )


def train(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    order: int = ORDER,
    discount: float = DISCOUNT,
) -> LanguageModel:
    """Train an n-gram model and save its trie under the vocabulary's directory.

    ``corpus`` must encode the documents that ``vocabulary`` was built from. Duplicate documents are
    counted each time. A model trained on an empty corpus assigns probability 1 to every token.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    bounds = _sample_slice_bounds(corpus, vocabulary, order)
    model = LanguageModel(
        vocabulary, f"{vocabulary.folder}/trie-{uuid.uuid4().hex}", bounds
    )

    def write_slice(messages: pa.Table, boundary_counts: pa.Table) -> pa.Table:
        levels = _count_slice_levels(messages, bounds)
        for boundary in boundary_counts.to_pylist():
            level = levels[len(boundary["context"]) - 1]
            node = -1 if boundary["is_last"] else 0
            level.counts[node], level.followers[node] = (
                boundary["uses"],
                boundary["followers"],
            )
        write_file(
            encode_levels(levels, discount),
            model.slice_path(messages["slice"][0].as_py()),
        )
        return messages.select(["slice"])[:1]

    # Both consumers of by_slice run in a single query, so they reuse the same shuffle.
    by_slice = _build_slice_messages(corpus, bounds, counted=True).groupBy("slice")
    totals = {
        name: F.sum(name).over(Window.partitionBy("context"))
        for name in ("uses", "followers")
    }
    boundary_counts = by_slice.applyInArrow(
        lambda messages: _count_boundary_contexts(messages, bounds), _BOUNDARY_SCHEMA
    ).withColumns(totals)
    with releasing_shuffles(corpus.sparkSession):
        by_slice.cogroup(boundary_counts.groupBy("slice")).applyInArrow(
            write_slice, "slice long"
        ).count()
    metadata = {"vocabulary": asdict(vocabulary), "fences": bounds.tolist()}
    write_file(pa.Table.from_pylist([metadata]), f"{model.folder}/model.arrow")
    return model


def _lookup_paths(requests: pa.Table, model: LanguageModel) -> pa.Table:
    slice_file = model.slice_path(requests["slice"][0].as_py())
    trie = TrieSlice(memory_map_file(slice_file) if model.vocabulary.tokens else None)
    responses = []
    for batch in iter_block_slices(requests["paths"].combine_chunks(), _REQUEST_BYTES):
        requested_paths = [
            unpack(paths) for paths in requests["paths"][batch].to_pylist()
        ]
        split_points = np.cumsum([paths.shape[1] for paths in requested_paths])[:-1]
        paths, inverse = deduplicate_paths(np.hstack(requested_paths))
        chunks = np.array_split(paths, 1 + paths.shape[1] // _PATHS_PER_SEARCH, axis=1)
        path_stats = np.hstack([trie.follow(chunk) for chunk in chunks])
        counts, codes = path_stats[0], path_stats[1:].astype(np.uint8)
        responses += [
            pack([counts.take(indices), *codes.take(indices, axis=1)])
            for indices in np.split(inverse, split_points)
        ]
    return requests.select(["block", "slice"]).append_column(
        "found", pa.array(responses)
    )


def _score_block(
    block_table: pa.Table, responses: pa.Table, model: LanguageModel
) -> pa.Table:
    """Score a block's documents using the trie lookup results for its distinct paths."""
    (block,) = block_table.drop_columns("ids").to_pylist()
    _, inverse = deduplicate_paths(_extract_paths(block, model.order)[1])
    path_stats = np.hstack(
        [unpack(packed) for packed in responses.sort_by("slice")["found"].to_pylist()]
    )
    lengths = np.array(block["lengths"])
    starts = lengths_to_offsets(lengths)[:-1]
    history_lengths = np.arange(len(inverse)) - np.repeat(starts, lengths) + 1

    # Entry i scores token i + 1, so a document's last word is correctly followed by an end token.
    unigram_counts = np.roll(path_stats[0, inverse], -1)
    unigram_probs = (unigram_counts + 1) / (
        model.vocabulary.tokens + model.vocabulary.distinct + 1
    )
    probs = unigram_probs
    for context_len in range(1, model.order):
        back_off, discounted_probs = WEIGHTS[
            path_stats[2 * context_len - 1 : 2 * context_len + 1].take(
                np.roll(inverse, context_len - 1), axis=1
            )
        ]
        probs = np.where(
            history_lengths >= context_len, discounted_probs + back_off * probs, probs
        )
    return pa.table(
        {
            "id": block_table["ids"].combine_chunks().flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), starts),
        }
    )


def score(corpus: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Score every document, including duplicates, in a corpus encoded with the model's vocabulary.

    Each row has the document id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (unigram log10 probability) and ``score`` (log10 probability under the full model). Counts and
    ``base_score`` are exact. ``score`` has a quantisation error of a few hundredths per token, in
    either direction.
    """
    ((n_tokens,),) = (
        corpus.select(F.explode("lengths"))
        .select(F.coalesce(F.sum("col"), F.lit(0)))
        .collect()
    )
    requests = _build_slice_messages(corpus, model.fences, counted=False).select(
        "*", model.vocabulary.lane(n_tokens)
    )
    responses = requests.groupBy("slice", "lane").applyInArrow(
        lambda group: _lookup_paths(group, model),
        "block long, slice long, found binary",
    )
    id_type = corpus.schema["ids"].dataType.elementType.simpleString()
    scores = (
        corpus.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block_table, block_responses: _score_block(
                block_table, block_responses, model
            ),
            f"id {id_type}, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scores.withColumnRenamed("id", id_col)
