"""Detection of load-sharing host pools as connected components of a CPU correlation graph.

To avoid creating a row per host pair, each service is partitioned into blocks of hosts. Each task
computes the correlation matrix for a pair of blocks (a tile) and emits one edge per host, pointing to
the first host in its local component. A connected components pass then merges the results across
tasks. Nearly every service fits in a single block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.peers import (
    FLAT_RANGE_TOLERANCE,
    MIN_SHARED_SLOTS,
    compute_service_loads,
)
from fleetgauge.functions.times import MINUTE
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialise, register_module_by_value

register_module_by_value(__name__)

_CELLS_PER_BATCH = 2**20


def _build_load_matrix(hosts: pd.DataFrame) -> np.ndarray:
    """Build a host-by-slot matrix of CPU loads, with NaN for missing values."""
    slots, columns = np.unique(
        np.concatenate(hosts["slots"].to_numpy()), return_inverse=True
    )
    matrix = np.full((len(hosts), len(slots)), np.nan)
    rows = np.repeat(np.arange(len(hosts)), hosts["slots"].map(len))
    matrix[rows, columns] = np.concatenate(hosts["loads"].to_numpy())
    return matrix


def _correlate_paired_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate corresponding rows of ``left`` and ``right``, mean-centring each pair over its shared slots."""
    pairs = np.where(np.isnan(left + right), np.nan, [left, right])
    has_variance = (
        np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2) >= FLAT_RANGE_TOLERANCE
    ).all(axis=0)
    a, b = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    norm_product = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return (a * b).sum(axis=1) / np.where(has_variance, norm_product, np.nan)


def _centre_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows and a 0/1 mask of non-missing values. Constant rows are masked out."""
    has_variance = (
        np.nanmax(matrix, axis=1) - np.nanmin(matrix, axis=1) >= FLAT_RANGE_TOLERANCE
    )
    valid_mask = ~np.isnan(matrix) & has_variance[:, None]
    return np.nan_to_num(
        matrix - np.nanmean(matrix, axis=1, keepdims=True)
    ), valid_mask.astype(float)


def _compute_correlation_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise correlations between the rows of ``left`` and ``right`` over their shared slots.

    A correlation is NaN if the pair shares too few slots or either series is constant.
    """
    (a, mask_a), (b, mask_b) = _centre_rows(left), _centre_rows(right)
    shared_counts = mask_a @ mask_b.T
    sums = np.array([a @ mask_b.T, mask_a @ b.T])
    sum_squares = np.array([a**2 @ mask_b.T, mask_a @ (b**2).T])
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_sum_squares = sum_squares - sums**2 / shared_counts
        correlations = (a @ b.T - sums.prod(axis=0) / shared_counts) / np.sqrt(
            centred_sum_squares.prod(axis=0)
        )

    # A series that is nearly constant over the shared slots causes catastrophic cancellation; recompute those pairs.
    is_unstable = (
        centred_sum_squares
        <= 1e-6 * sum_squares + shared_counts * FLAT_RANGE_TOLERANCE**2
    ).any(axis=0)
    has_min_overlap = shared_counts >= MIN_SHARED_SLOTS
    unstable_pairs = np.argwhere(has_min_overlap & is_unstable)
    batch_size = max(_CELLS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(unstable_pairs), batch_size):
        rows, columns = unstable_pairs[start : start + batch_size].T
        correlations[rows, columns] = _correlate_paired_rows(left[rows], right[columns])
    return np.where(has_min_overlap, correlations, np.nan)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def find_load_sharing_groups(
    samples: DataFrame,
    samplers: DataFrame,
    min_correlation: float = 0.6,
    block_hosts: int = 1000,
) -> DataFrame:
    """Return each host with its group's first host and size. An isolated host forms a singleton group."""

    def compute_spanning_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("host")
        hosts = tile["host"].to_numpy()
        block_ids = tile["own"].to_numpy()
        loads = _build_load_matrix(tile)
        # Pairs within a block are handled by the diagonal tile, which contains only that block.
        left = block_ids == block_ids.min()
        right = block_ids == block_ids.max()
        adjacency = np.zeros((len(hosts), len(hosts)), bool)
        adjacency[np.ix_(left, right)] = (
            np.round(_compute_correlation_matrix(loads[left], loads[right]), 6)
            >= min_correlation
        )
        return pd.DataFrame(
            {
                "host": hosts,
                "linked_to": hosts[
                    _label_connected_components(adjacency | adjacency.T)
                ],
            }
        )

    host_series = materialise(
        compute_service_loads(samples, samplers, 5 * MINUTE)
        .groupBy("service_name", "host")
        .agg(F.expr("collect_list(struct(slot, host_cpu)) AS series"))
        .selectExpr(
            "service_name", "host", "series.slot AS slots", "series.host_cpu AS loads"
        )
    )
    block_counts = host_series.groupBy("service_name").agg(
        F.ceil(F.count("*") / block_hosts).alias("blocks")
    )
    edges = (
        lookup(host_series, materialise(block_counts), ["service_name"])
        .selectExpr(
            "*",
            "pmod(xxhash64(host), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(own, other) * blocks + greatest(own, other) AS tile")
        .groupBy("service_name", "tile")
        .applyInPandas(compute_spanning_edges, "host STRING, linked_to STRING")
    )
    roots = connected_components(edges, "host", "linked_to").toDF("host", "root")
    group_sizes = roots.groupBy(F.col("root").alias("group_host")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = host_series.join(roots, "host", "left").select(
        "host", "service_name", F.coalesce("root", "host").alias("group_host")
    )
    return lookup(members, group_sizes, ["group_host"], "left").fillna(1, "group_size")
