"""Approximate nearest neighbours along randomly shifted Z-order curves.

Points that are close in space tend to be close on at least one of several shifted space-filling
curves (Liao, Lopez and Leutenegger, ICDE 2001). The search is therefore a distributed sort followed
by constant work per point. Dense regions and duplicate points add no extra cost.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from driptide.workspace import checkpoint

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Z_ORDER_BITS = 16


class _Points(NamedTuple):
    ids: np.ndarray
    owners: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Points":
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        return cls(batch["id"].to_numpy(), batch["owner"].to_numpy(), vectors)

    def pick(self, rows) -> "_Points":
        return _Points(*(column[rows] for column in self))


def nearest_neighbours(
    points: DataFrame, k: int, n_curves: int = 8, window_size: int = 128, seed: int = 0
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours among points with a different owner.

    ``points`` has a unique bigint ``id``, a bigint ``owner`` and a ``vector`` of finite doubles.
    Returns ``id``, ``rank``, ``match`` and the exact Euclidean ``distance``. If fewer than ``k``
    points are eligible, all of them are returned. Increasing ``n_curves`` or ``window_size`` (the
    points searched on either side along each curve) improves recall at proportional cost.
    """
    points = checkpoint(points.select("id", "owner", "vector"))
    low, high = points.selectExpr(
        "min(array_min(vector))", "max(array_max(vector))"
    ).first()
    fallback = _select_fallback_points(points, k)

    def add_z_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = (_Points.of(batch).vectors - low) / (high - low or 1.0)
            for curve in range(n_curves):
                with_curve = batch.append_column(
                    "curve", pa.array(np.full(len(batch), curve))
                )
                yield with_curve.append_column(
                    "place", _compute_z_order(scaled, [seed, curve])
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            curve_ids = batch["curve"].to_numpy()
            for curve in np.unique(curve_ids):
                yield _search_curve_segment(
                    _Points.of(batch).pick(curve_ids == curve), fallback, k, window_size
                )

    sort_keys = ["curve", "place", xxhash64("curve", "id")]
    rank_window = Window.partitionBy("id").orderBy("distance", "match")
    return (
        points.mapInArrow(
            add_z_order, f"{points.schema.toDDL()}, curve bigint, place binary"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(search_partition, "id bigint, match bigint, distance double")
        .repartition("id")
        .groupBy("id", "match")
        .agg(F.min("distance").alias("distance"))
        .select(
            "id", F.row_number().over(rank_window).alias("rank"), "match", "distance"
        )
        .filter(col("rank") <= k)
    )


def _select_fallback_points(points: DataFrame, k: int) -> _Points | None:
    """Select ``2 * k`` points, at most ``k`` per owner, so every query has ``k`` fallbacks."""
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("id"))
    fallback = (
        points.withColumn("place", row_number)
        .filter(col("place") <= k)
        .orderBy("id")
        .limit(2 * k)
    )
    batches = fallback.toArrow().combine_chunks().to_batches()
    return _Points.of(batches[0]) if batches and len(batches[0]) else None


def _compute_z_order(scaled: np.ndarray, seed: list[int]) -> pa.Array:
    """Compute Z-order codes for points in the unit cube, with a random shift and axis order."""
    rng = np.random.default_rng(seed)
    n_dims = scaled.shape[1]
    shifted = (scaled[:, rng.permutation(n_dims)] + rng.random(n_dims)) / 2
    cells = np.minimum(shifted * 2**_Z_ORDER_BITS, 2**_Z_ORDER_BITS - 1).astype(
        np.uint32
    )
    bits = (
        cells[:, None, :] >> np.arange(_Z_ORDER_BITS, dtype=np.uint32)[::-1, None]
    ) & 1
    codes = np.packbits(bits.reshape(len(scaled), -1).astype(np.uint8), axis=1)
    return pa.array(map(bytes, codes), pa.binary())


def _search_curve_segment(
    segment: _Points, fallback: _Points, k: int, window_size: int
) -> pa.RecordBatch:
    """Find the nearest neighbours of each point in a curve segment among nearby candidates."""
    # Exclude the interior of long same-owner runs, which would displace valid candidates.
    run_ids = np.cumsum(np.r_[0, segment.owners[1:] != segment.owners[:-1]])
    padded = np.pad(run_ids, k, constant_values=(-1, -2))
    eligible = np.flatnonzero(padded[: -2 * k] != padded[2 * k :])

    results = []
    for start in range(0, len(segment.ids), window_size):
        left, right = np.searchsorted(eligible, [start, start + window_size])
        nearby = segment.pick(
            eligible[max(left - window_size, 0) : right + window_size]
        )
        extra_candidates = fallback.pick(~np.isin(fallback.ids, nearby.ids))
        candidates = _Points(*map(np.concatenate, zip(nearby, extra_candidates)))
        results.append(
            _find_k_nearest(
                segment.pick(slice(start, start + window_size)), candidates, k
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["id", "match", "distance"]
    )


def _find_k_nearest(
    queries: _Points, candidates: _Points, k: int
) -> tuple[np.ndarray, ...]:
    # Squared distance minus the query's squared norm, which doesn't affect the ranking.
    scores = (candidates.vectors**2).sum(
        axis=1
    ) - 2 * queries.vectors @ candidates.vectors.T
    scores[queries.owners[:, None] == candidates.owners] = np.inf
    n_matches = min(k, len(candidates.ids))
    matches = candidates.pick(
        np.argpartition(scores, n_matches - 1, axis=1)[:, :n_matches].ravel()
    )
    queries = queries.pick(np.repeat(np.arange(len(queries.ids)), n_matches))
    distances = np.linalg.norm(queries.vectors - matches.vectors, axis=1)
    is_other_owner = queries.owners != matches.owners
    return (
        queries.ids[is_other_owner],
        matches.ids[is_other_owner],
        distances[is_other_owner],
    )
