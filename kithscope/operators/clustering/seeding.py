"""Clustering with automatic initialisation, based on scalable K-means++ (Bahmani et al., VLDB 2012).

A few passes sample a bounded pool of candidates, favouring points far from those already sampled. The pool
is reduced to several sets of initial centres, which are then refined together on the full dataset. Sampling
uses a hash of each point's coordinates, so the candidates are independent of partitioning and row order.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from kithscope.operators.clustering.centres import MAX_CENTRES, Centres
from kithscope.operators.clustering.kernels import find_nearest
from kithscope.operators.clustering.points import (
    ClusterTotals,
    PointBlocks,
    filter_finite_points,
    with_nearest_centre,
)
from kithscope.plans.workspace import materialize
from kithscope.schemas import AXES

_log = logging.getLogger(__name__)

_SAMPLING_ROUNDS = 3
_OVERSAMPLING_FACTOR = 8
_POOL_RESTARTS, _POOL_ITERATIONS = 24, 12
_NUM_REFINED_STARTS = 3
_WEIGHT_COLUMN = "_copies"


class Clustering(NamedTuple):
    centres: Centres
    totals: ClusterTotals


def fit_clusters(
    points: DataFrame,
    k: int,
    axes: Sequence[str] = AXES,
    tolerance: float = 0.001,
    seed: int = 0,
    max_iterations: int = 200,
) -> Clustering:
    """Fit `k` distinct, non-empty clusters, or one per distinct point if there are fewer than `k`.

    A run converges when updating the centres to their means would reduce the squared error by a fraction of
    at most `tolerance`. The totals correspond to the returned centres. Runs that have not converged after
    `max_iterations` are discarded with a warning, and RuntimeError is raised if none has converged.
    """
    samples_per_round = k * _OVERSAMPLING_FACTOR
    if not 0 < samples_per_round * _SAMPLING_ROUNDS <= MAX_CENTRES:
        raise ValueError(f"cannot learn {k} clusters")
    weighted_points = materialize(
        filter_finite_points(points, axes)
        .groupBy(*axes)
        .agg(F.count("*").alias(_WEIGHT_COLUMN))
    )

    def append_samples(positions: np.ndarray, count: int, round_no: int) -> np.ndarray:
        return np.concatenate(
            [
                positions,
                _sample_candidates(
                    weighted_points, axes, positions, count, (seed, round_no)
                ),
            ]
        )

    pool = np.empty((0, len(axes)))
    for round_no in range(_SAMPLING_ROUNDS):
        pool = append_samples(pool, samples_per_round, round_no)
    with PointBlocks(weighted_points, axes, _WEIGHT_COLUMN) as blocks:
        [pool_totals] = blocks.totals([Centres.numbered(pool)])
        if len(pool) <= k:
            return Clustering(Centres.numbered(pool), pool_totals)
        active, converged = _choose_start_sets(pool, pool_totals.sizes, k, seed), []
        for iteration in range(max_iterations):
            centre_sets = list(map(Centres.numbered, active))
            active = []
            for centres, totals in zip(centre_sets, blocks.totals(centre_sets)):
                means = (
                    totals.sums[totals.sizes > 0] / totals.sizes[totals.sizes > 0, None]
                )
                if len(means) < len(centres):
                    active.append(
                        append_samples(
                            means, k - len(means), _SAMPLING_ROUNDS + iteration
                        )
                    )
                elif _improvement_exceeds_tolerance(
                    centres.positions, means, totals, tolerance
                ):
                    active.append(means)
                else:
                    converged.append(Clustering(centres, totals))
            if not active:
                break
    if not converged:
        raise RuntimeError(
            f"the clusters did not settle in {max_iterations} iterations"
        )
    if active:
        _log.warning(
            "discarded %d starts that did not settle in %d iterations",
            len(active),
            max_iterations,
        )
    return min(converged, key=lambda clustering: clustering.totals.squared_errors.sum())


def _improvement_exceeds_tolerance(
    positions: np.ndarray, means: np.ndarray, totals: ClusterTotals, tolerance: float
) -> bool:
    sse_reduction = np.minimum(
        totals.sizes * np.square(means - positions).sum(axis=1), totals.squared_errors
    )
    return sse_reduction.sum() > tolerance * totals.squared_errors.sum()


def _sample_candidates(
    points: DataFrame,
    axes: Sequence[str],
    selected: np.ndarray,
    count: int,
    salt: tuple[int, int],
) -> np.ndarray:
    """Sample up to `count` new points, weighted by frequency times squared distance to the nearest in `selected`."""
    weight = col(_WEIGHT_COLUMN)
    if len(selected):
        points = with_nearest_centre(
            points, Centres.numbered(selected), "squared_distance", axes=axes
        )
        weight = weight * col("squared_distance")
    uniform = (shiftrightunsigned(xxhash64(*axes, *map(lit, salt)), 12) + 0.5) / 2**52
    samples = (
        points.filter(weight > 0)
        .orderBy(-log(uniform) / weight, *axes)
        .limit(count)
        .select(*axes)
        .collect()
    )
    return np.array(samples, dtype=float).reshape(len(samples), len(axes))


def _choose_start_sets(
    pool: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[np.ndarray]:
    """Run weighted K-means++ with restarts on the candidate pool, and return the centre sets with the lowest SSE."""
    rng = np.random.default_rng(seed)
    candidates = np.ascontiguousarray(pool.T)
    positions_by_sse = {}
    for _ in range(_POOL_RESTARTS):
        selected, sq_distances = [], np.ones(len(pool))
        for _ in range(k):
            scores = weights * sq_distances / rng.exponential(size=len(pool))
            scores[selected] = -1
            selected.append(scores.argmax())
            labels, sq_distances, _ = find_nearest(candidates, pool[selected])
        positions = pool[selected]
        for _ in range(_POOL_ITERATIONS):
            sizes = np.bincount(labels, weights, k)
            sums = np.stack(
                [np.bincount(labels, weights * axis, k) for axis in candidates], axis=1
            )
            positions[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
            labels, sq_distances, _ = find_nearest(candidates, positions)
        positions_by_sse[float(weights @ sq_distances)] = positions
    return [
        positions_by_sse[sse] for sse in sorted(positions_by_sse)[:_NUM_REFINED_STARTS]
    ]
