"""A binary trie self-join that links 64-bit fingerprints within a small Hamming distance.

Pairs of trie nodes are traversed from the root, tracking the Hamming distance between their prefixes.
A pair that exceeds the distance budget is pruned along with its descendants. Spark joins traverse the
top of the trie until a node pair fits in one task, so dense regions are simply split at a greater
depth. The remaining levels are traversed within tasks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialise

TASK_FINGERPRINTS = 2**21

_BITS_PER_JOIN = 4
_PAIRS_PER_BATCH = 2**15


def _iter_close_pairs(
    values: np.ndarray, root_pair: list[int], depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield the index pairs of ``values`` within Hamming distance ``budget`` under one pair of nodes.

    ``values`` must be sorted and distinct. A node is a range of ``values``, and a pair is two ranges
    plus the number of differing prefix bits. Traversal starts from ``root_pair`` at ``depth``.
    """
    stack = [(depth, np.array(root_pair, np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = endpoints = pairs[[0, 2]][:, is_leaf_pair]
        yield endpoints[
            :,
            (left != right)
            & (np.bitwise_count(values[left] ^ values[right]) <= budget),
        ]
        if is_leaf_pair.all():
            continue

        start_a, stop_a, start_b, stop_b, errors = pairs[:, ~is_leaf_pair]
        shift = np.uint64(63 - depth)
        split_a, split_b = (
            np.searchsorted(values, (values[start] >> shift | 1) << shift)
            for start in (start_a, start_b)
        )
        # Prune the mirrored pair when a node is paired with itself, to avoid visiting it twice.
        mirrored_errors = np.where(start_a == start_b, budget + 1, errors + 1)
        children = np.concatenate(
            [
                [start_a, split_a, start_b, split_b, errors],
                [split_a, stop_a, split_b, stop_b, errors],
                [start_a, split_a, split_b, stop_b, errors + 1],
                [split_a, stop_a, start_b, split_b, mirrored_errors],
            ],
            axis=1,
            dtype=np.int32,
        )
        candidates = children[
            :,
            (children[4] <= budget)
            & (children[0] < children[1])
            & (children[2] < children[3]),
        ]
        stack += [
            (depth + 1, candidates[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, candidates.shape[1], _PAIRS_PER_BATCH)
        ]


def _union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Merge components along ``edges`` in place, so ``roots`` maps each index to the smallest in its component."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, depth: int, errors: int, budget: int
) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the components of the close pairs under two nodes."""
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    values = np.union1d(left, right)
    start_a, start_b = np.searchsorted(values, np.array([left.min(), right.min()]))
    root_pair = [start_a, start_a + len(left), start_b, start_b + len(right), errors]
    roots = np.arange(len(values))
    pending_edges = np.empty((2, 0), np.int32)
    for edges in _iter_close_pairs(values, root_pair, depth, budget):
        pending_edges = np.hstack([pending_edges, edges])
        if pending_edges.shape[1] > _PAIRS_PER_BATCH:
            _union_components(roots, pending_edges)
            pending_edges = pending_edges[:, :0]
    _union_components(roots, pending_edges)
    is_non_root = roots != np.arange(len(values))
    signed_values = values.view(np.int64)
    return pa.record_batch(
        {"left": signed_values[is_non_root], "right": signed_values[roots[is_non_root]]}
    )


def _expand_frontier(frontier: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Return the child pairs of ``frontier`` that stay within the distance budget, with their combined ``size``."""
    parent = F.shiftrightunsigned("node", _BITS_PER_JOIN)
    for side in ("left", "right"):
        children = nodes.select(parent, "node", "row_count").toDF(
            side, f"{side}_child", f"{side}_size"
        )
        frontier = frontier.join(children, side)
    diff_bits = (
        F.col("left_child")
        .bitwiseXOR(F.col("right_child"))
        .bitwiseAND(2**_BITS_PER_JOIN - 1)
    )
    pairs = frontier.filter("left != right OR left_child <= right_child").select(
        "left_child",
        "right_child",
        F.col("errors") + F.bit_count(diff_bits),
        F.col("left_size") + F.col("right_size"),
    )
    return pairs.toDF("left", "right", "errors", "size").filter(
        F.col("errors") <= budget
    )


def _traverse_in_tasks(
    pairs: DataFrame,
    node_fingerprints: DataFrame,
    nodes: DataFrame,
    depth: int,
    budget: int,
) -> DataFrame:
    required_nodes = materialise(
        pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    )
    subtries = (
        lookup(node_fingerprints, required_nodes, ["node"], counts=nodes)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(subtries.toDF(side, f"{side}_prints").hint("merge"), side)

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, errors in zip(*batch.columns):
                yield _build_spanning_forest(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    depth,
                    errors.as_py(),
                    budget,
                )

    return pairs.select("left_prints", "right_prints", "errors").mapInArrow(
        traverse_partition, "left long, right long"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_fingerprints: int = TASK_FINGERPRINTS,
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialised table of distinct ``fingerprint`` values. No task holds more than
    ``task_fingerprints`` of them at a time, and a dense cluster yields a tree rather than all of its pairs.
    """
    frontier = fingerprints.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right", "0 AS errors"
    )
    fits_in_task = F.col("size") <= max(task_fingerprints, 2)
    edge_dfs = [frontier.select("left", "right").limit(0)]
    for depth in range(_BITS_PER_JOIN, 65, _BITS_PER_JOIN):
        node_fingerprints = fingerprints.select(
            F.shiftrightunsigned("fingerprint", 64 - depth).alias("node"), "fingerprint"
        )
        nodes = node_fingerprints.groupBy("node").agg(F.count("*").alias("row_count"))
        pairs = materialise(_expand_frontier(frontier, nodes, max_distance))
        ((num_small_pairs, num_large_pairs),) = pairs.select(
            F.count_if(fits_in_task), F.count_if(~fits_in_task)
        ).collect()
        if num_small_pairs:
            edge_dfs.append(
                _traverse_in_tasks(
                    pairs.filter(fits_in_task),
                    node_fingerprints,
                    nodes,
                    depth,
                    max_distance,
                )
            )
        if not num_large_pairs:
            break
        frontier = pairs.filter(~fits_in_task).drop("size")
    return reduce(DataFrame.union, edge_dfs)
