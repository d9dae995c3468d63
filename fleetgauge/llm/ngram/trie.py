"""One slice of an n-gram trie (Pibiri and Venturini, 2017): a range of the sorted n-grams, stored by level.

A *path* is a column of word ids, one per level. Each level stores its nodes' word ids, child pointers,
probabilities and back-off weights. Word ids are offset by the last value of the previous context, so
the whole level is one increasing sequence. Probabilities and weights are quantised to one byte each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetgauge.llm.ngram.elias_fano import EliasFano
from fleetgauge.llm.text import lengths_to_offsets

# Codes 0 to 254 map to weights from 1 down to 1e-14, with finer resolution near 1. Code 255 maps to zero.
_DECADES = 14
WEIGHTS = np.append(10 ** (-_DECADES * (np.arange(255) / 254) ** 2), 0)
_ONE, _ZERO = 0, 255

_LEVEL = pa.schema(
    [
        (name, pa.large_binary())
        for name in ("words", "pointers", "counts", "own", "back_off")
    ]
)


def quantise(weights: np.ndarray) -> np.ndarray:
    """Quantise values in [0, 1] to one-byte indices into ``WEIGHTS``."""
    neg_log_weights = -np.log10(np.clip(weights, WEIGHTS[254], 1))
    return np.where(
        weights > 0, np.rint(254 * np.sqrt(neg_log_weights / _DECADES)), _ZERO
    ).astype(np.uint8)


def deduplicate_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``paths`` and each input column's index into them."""
    keys = paths[0].astype(np.int64) - paths[0].min()
    for words in paths[1:]:
        radix = int(words.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    distinct_indices = np.empty(len(distinct_keys), np.int64)
    distinct_indices[inverse] = np.arange(len(keys))
    return paths.take(distinct_indices, axis=1), inverse


@dataclass
class CountedLevel:
    """The nodes of one trie level before encoding. The leaf level has no ``pointers`` or ``followers``."""

    words: np.ndarray
    counts: np.ndarray
    pointers: np.ndarray | None = None
    followers: np.ndarray | None = None


def count_levels(paths: np.ndarray, counts: np.ndarray) -> list[CountedLevel]:
    """Build trie levels from sorted, distinct ``paths`` and their counts."""
    levels, parent_starts = [], None
    is_new_node = np.arange(len(counts)) == 0
    for words in paths:
        is_new_node[1:] |= words[1:] != words[:-1]
        node_starts = np.flatnonzero(is_new_node)
        if levels:
            levels[-1].pointers = np.append(
                np.searchsorted(node_starts, parent_starts), len(node_starts)
            )
            levels[-1].followers = np.diff(levels[-1].pointers)
        levels.append(
            CountedLevel(words[node_starts], np.add.reduceat(counts, node_starts))
        )
        parent_starts = node_starts
    return levels


def encode_levels(levels: list[CountedLevel], discount: float) -> pa.Table:
    """Apply absolute discounting and encode each level as one row."""
    rows = []
    for parent, level in zip([None, *levels], levels):
        if parent is None:
            row = {
                "words": EliasFano.encode(level.words),
                "counts": EliasFano.encode(lengths_to_offsets(level.counts)),
            }
        else:
            n_children = np.diff(parent.pointers)
            id_offsets = lengths_to_offsets(level.words[parent.pointers[1:] - 1] + 1)[
                :-1
            ]
            row = {
                "words": EliasFano.encode(
                    level.words + np.repeat(id_offsets, n_children)
                ),
                "own": quantise(
                    (level.counts - discount) / np.repeat(parent.counts, n_children)
                ),
            }
        if level.pointers is not None:
            row["pointers"] = EliasFano.encode(level.pointers)
            row["back_off"] = quantise(discount * level.followers / level.counts)
        rows.append({name: array.tobytes() for name, array in row.items()})
    return pa.Table.from_pylist(rows, _LEVEL)


class TrieSlice:
    """Encoded trie levels, queried in place. Passing ``None`` creates an empty trie."""

    def __init__(self, encoded: pa.Table | None):
        self._levels = []
        for depth in range(0 if encoded is None else len(encoded)):
            cells = {name: encoded[name][depth] for name in _LEVEL.names}
            level = {
                name: np.frombuffer(cell.as_buffer(), np.uint8)
                for name, cell in cells.items()
                if cell.is_valid
            }
            sequences = {
                name: EliasFano(level[name])
                for name in ("words", "pointers", "counts")
                if name in level
            }
            self._levels.append(level | sequences)

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node at ``depth`` for each (parent, word) pair, and whether it exists."""
        sequence = self._levels[depth]["words"]
        if depth == 0:
            return sequence.successors(words)
        pointers = self._levels[depth - 1]["pointers"]
        is_new_parent = np.diff(parents, prepend=-1) != 0
        start = pointers[parents[is_new_parent]]
        stop = pointers[parents[is_new_parent] + 1]
        id_offsets = np.where(start > 0, sequence[np.maximum(start - 1, 0)] + 1, 0)
        parent_indices = np.cumsum(is_new_parent) - 1
        nodes, is_match = sequence.successors(id_offsets[parent_indices] + words)
        return nodes, is_match & (nodes < stop[parent_indices])

    def follow(self, paths: np.ndarray) -> np.ndarray:
        """Look up ``paths``, returning a row of first-word counts, then two rows of codes per subsequent word.

        The codes are the back-off weight of the word's context and the word's discounted probability in
        that context. Where the context or word is missing from the trie, they decode to one and zero
        respectively.
        """
        path_stats = np.zeros((2 * len(paths) - 1, paths.shape[1]), np.int64)
        path_stats[1::2], path_stats[2::2] = _ONE, _ZERO
        active = np.arange(paths.shape[1])
        nodes = np.zeros(paths.shape[1], np.int64)
        for depth, level in enumerate(self._levels):
            words = paths[depth, active]
            # Adjacent paths often share a prefix, so look it up only once.
            is_new_prefix = (np.diff(nodes, prepend=-1) != 0) | (
                np.diff(words, prepend=-1) != 0
            )
            children, exists = self._children(
                depth, nodes[is_new_prefix], words[is_new_prefix]
            )
            prefix_indices = np.cumsum(is_new_prefix) - 1
            active = active[exists[prefix_indices]]
            nodes = children[prefix_indices][exists[prefix_indices]]
            if depth == 0:
                counts = np.zeros(len(children), np.int64)
                counts[exists] = (
                    level["counts"][children[exists] + 1]
                    - level["counts"][children[exists]]
                )
                path_stats[0] = counts[prefix_indices]
            else:
                path_stats[2 * depth, active] = level["own"][nodes]
            if "back_off" in level:
                path_stats[2 * depth + 1, active] = level["back_off"][nodes]
        return path_stats
