"""Piecewise linear and piecewise constant segmentation for time series compression and change point detection."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, from_micros
from fleetgauge.operators.samples import deduplicate_points, compute_slot_means
from fleetgauge.schemas import CPU
from fleetgauge.workspace import register_module_by_value

register_module_by_value(__name__)


def _simplify_douglas_peucker(
    times_us: np.ndarray, values: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Extend ``keep_mask`` with vectorised Douglas-Peucker splits until all errors are within ``tolerance``."""
    indices = np.arange(len(times_us))
    pending_idx = indices[~keep_mask]
    while len(pending_idx):
        vertex_idx = indices[keep_mask]
        segment_ids = np.searchsorted(vertex_idx, pending_idx)
        left = vertex_idx[segment_ids - 1]
        right = vertex_idx[segment_ids]
        fraction = (times_us[pending_idx] - times_us[left]) / (
            times_us[right] - times_us[left]
        )
        error = np.abs(
            values[left]
            + fraction * (values[right] - values[left])
            - values[pending_idx]
        )

        # Favour out-of-tolerance points near the segment's middle to keep splits balanced on oscillating series.
        scores = np.where(
            error > tolerance,
            error * np.sqrt(np.minimum(pending_idx - left, right - pending_idx)),
            0,
        )
        max_scores = np.zeros(len(vertex_idx))
        np.maximum.at(max_scores, segment_ids, scores)
        split_mask = (scores > 0) & (scores == max_scores[segment_ids])
        keep_mask[pending_idx[split_mask]] = True
        pending_idx = pending_idx[(max_scores[segment_ids] > 0) & ~split_mask]
    return keep_mask


def compress(
    samples: DataFrame, metric: str = "ram_used_gb", tolerance: float = 0.25
) -> DataFrame:
    """Downsample each host's series so that linear interpolation restores every point within ``tolerance``.

    Each sorted batch is simplified independently and retains its endpoints, so the error bound holds
    wherever range partitioning splits a high-volume host.
    """

    def simplify_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            host_codes = pd.factorize(batch["host"], use_na_sentinel=False)[0]
            endpoint_mask = (np.diff(host_codes, prepend=-1) != 0) | (
                np.diff(host_codes, append=-1) != 0
            )
            yield batch[
                _simplify_douglas_peucker(
                    batch["us"].to_numpy(),
                    batch[metric].to_numpy(),
                    endpoint_mask,
                    tolerance,
                )
            ]

    sorted_points = (
        deduplicate_points(samples, metric)
        .repartitionByRange("host", "us")
        .sortWithinPartitions("host", "us")
    )
    return sorted_points.mapInPandas(simplify_batches, sorted_points.schema).select(
        "host", from_micros("us").alias("ts"), metric
    )


def _find_segment_bounds(
    values: np.ndarray, min_slots: int, min_gain: float
) -> list[int]:
    """Return the segment boundaries found by binary segmentation, including 0 and the series length."""
    bounds = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_slots, size - min_slots + 1)
        if len(left_sizes):
            cusum = np.cumsum(values[start:end] - values[start:end].mean())[
                left_sizes - 1
            ]
            gain = np.round(cusum**2 * size / (left_sizes * (size - left_sizes)), 4)
            if gain.max() > min_gain:
                change_point = start + int(left_sizes[gain.argmax()])
                bounds.append(change_point)
                pending += [(start, change_point), (change_point, end)]
    return sorted(bounds)


def find_steady_cpu_segments(
    samples: DataFrame, min_slots: int = 6, min_gain: float = 5000.0
) -> DataFrame:
    """Find segments of steady CPU load in each host's ten-minute means.

    A segment is split at the point that most reduces the squared error, if the reduction exceeds
    ``min_gain``. Each host is collected into one array of at most 144 means per day, at any sampling rate.
    """

    @F.pandas_udf("array<int>")
    def segment_bounds_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: _find_segment_bounds(values, min_slots, min_gain)
        )

    segments_expr = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> slice(slots, bounds[i] + 1, stop - bounds[i]))"
    return (
        compute_slot_means(samples, CPU, 10 * MINUTE)
        .groupBy("host")
        .agg(F.expr("sort_array(collect_list(struct(slot, mean))) AS slots"))
        .withColumn("bounds", segment_bounds_udf("slots.mean"))
        .selectExpr("host", f"explode({segments_expr}) AS piece")
        .select(
            "host",
            from_micros(F.array_min("piece.slot")).alias("first_slot"),
            from_micros(F.array_max("piece.slot")).alias("last_slot"),
            F.size("piece").cast("long").alias("slot_count"),
            F.expr(
                "aggregate(piece.mean, 0D, (sum, level) -> sum + level) / size(piece) AS avg_cpu"
            ),
        )
    )
