"""A byte-level BPE vocabulary and rank-based merging of pre-tokens."""

import base64
import heapq
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetgauge.llm.text import as_lists, lengths_to_offsets, get_bytes_and_offsets

# The pre-tokenisation pattern used with the public 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 2**20

_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORISED_LENGTH = 48


class Tokenizer:
    """A BPE tokenizer defined by token ranks, which also serve as ids, and a pre-tokenisation pattern.

    The pattern must match every character and contain no capturing groups or lookbehinds. Ranks must
    be below ``MAX_TOKENS``, which bounds the broadcast size.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if max(ranks.values()) >= MAX_TOKENS:
            raise ValueError(f"ranks must be below {MAX_TOKENS}")
        self.pattern = regex.compile(pattern)
        self._ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with a base64 token and its rank on each line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, pretokens: Sequence[Sequence[str]]) -> pa.ListArray:
        """Encode each list of pre-tokens as token ids. Each distinct pre-token is merged only once."""
        pretoken_lists = pa.array(pretokens, pa.list_(pa.string()))
        dict_encoded = pretoken_lists.flatten().dictionary_encode()
        ids = self._merge_all(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pretoken_lists.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, which may not be valid UTF-8. An out-of-range id raises an error."""
        tokens = as_lists(
            self._tokens.take(ids.flatten()),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, pa.scalar(b"")), None)

    def _merge_all(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges, vectorised for short pre-tokens: each step merges one pair per row of an id matrix."""
        data, offsets = get_bytes_and_offsets(pretokens)
        exact_match_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        lengths = np.where(exact_match_ids < 0, np.diff(offsets), 0)
        results = [
            (
                np.flatnonzero(exact_match_ids >= 0),
                exact_match_ids[exact_match_ids >= 0, None],
            )
        ]
        for index in np.flatnonzero(lengths > _MAX_VECTORISED_LENGTH):
            results.append(
                (
                    np.array([index]),
                    np.array([self._merge_long(pretokens[index].as_py())]),
                )
            )

        max_width = min(lengths.max(initial=1), _MAX_VECTORISED_LENGTH)
        indices = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            indices = np.append(indices, new_indices)
            ids = np.vstack(
                [
                    ids,
                    self._byte_ids[data[offsets[new_indices, None] + np.arange(width)]],
                ]
            )
            pairs = ids[:, :-1].astype(np.int64) * MAX_TOKENS + ids[:, 1:]
            merge_ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_pos = merge_ranks.argmin(axis=1)
            min_ranks = merge_ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            results.append((indices[~can_merge], ids[~can_merge]))
            indices = indices[can_merge]
            ids = ids[can_merge]
            merge_pos = merge_pos[can_merge]
            ids = np.where(
                np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(merge_pos)), merge_pos] = min_ranks[can_merge]

        counts = np.zeros(len(pretokens), np.int64)
        for indices, ids in results:
            counts[indices] = ids.shape[1]
        starts = lengths_to_offsets(counts)
        flat_ids = np.empty(starts[-1], np.int32)
        for indices, ids in results:
            flat_ids[starts[indices, None] + np.arange(ids.shape[1])] = ids
        return as_lists(flat_ids, counts)

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Merge one long pre-token in O(n log n) using a heap of candidate pairs."""
        size = len(pretoken)
        token_stop = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_stop[start]) < size:
                if (
                    rank := self._ranks.get(pretoken[start : token_stop[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_stop[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if token_stop[start] == middle and token_stop[middle] == stop:
                token_stop[start], token_stop[middle], prev_start[stop] = (
                    stop,
                    None,
                    start,
                )
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[pretoken[start:stop]]
            for start, stop in enumerate(token_stop[:size])
            if stop is not None
        ]
