"""Distributed passes over the points. Centres are sent to the executors, and only per-centre totals are collected."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stddev_pop

from kithscope.functions.text import is_finite
from kithscope.operators.clustering import kernels
from kithscope.operators.clustering.centres import Centres
from kithscope.plans.sizing import right_sized
from kithscope.schemas import AXES

# Up to this many subtotals (tasks times centres) are summed on the driver to avoid an extra shuffle.
_MOST_GATHERED_SUBTOTALS = 20_000


def filter_finite_points(points: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Drop rows with a null, NaN or infinite coordinate, which cannot be clustered."""
    return points.filter(reduce(and_, map(is_finite, axes)))


def standard_deviations(points: DataFrame, axes: Sequence[str] = AXES) -> np.ndarray:
    """Return the population standard deviation of each axis, or 1 for axes with zero variance."""
    stddevs = filter_finite_points(points, axes).agg(*map(stddev_pop, axes)).first()
    return np.array([stddev or 1.0 for stddev in stddevs])


def with_nearest_centre(
    points: DataFrame, centres: Centres, *extra_cols: str, axes: Sequence[str] = AXES
) -> DataFrame:
    """Return the finite points with the `cid` of their nearest finite centre, or no rows if there is none.

    `extra_cols` may include ``squared_distance``, ``squared_runner_up`` (to the second-nearest centre),
    and the centre's coordinates, which are named ``c`` followed by the axis.
    """
    valid_df = filter_finite_points(points, axes)
    centres = centres.finite()
    template_df = valid_df.withColumns(
        {
            "cid": lit(None).cast("string"),
            **{c: lit(None).cast("double") for c in extra_cols},
        }
    )
    if not centres:
        return template_df.filter(lit(False))
    kernel = partial(
        kernels.label,
        axes=axes,
        ids=centres.ids,
        positions=centres.positions,
        wanted=["cid", *extra_cols],
    )
    return valid_df.mapInArrow(kernel, template_df.schema)


class ClusterTotals(NamedTuple):
    """The point count, squared error and coordinate sums of each cluster, in centre order."""

    sizes: np.ndarray
    squared_errors: np.ndarray
    sums: np.ndarray


class PointBlocks:
    """A context manager that caches the finite points as dense blocks for repeated passes.

    Lineage does not grow between passes, and blocks are recomputed after executor loss.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str] = AXES,
        weight_col: str | None = None,
    ):
        self._weighted = weight_col is not None
        self._totals = [f"total_{i}" for i in range(len(axes) + 2)]
        columns = [col(name).cast("double") for name in (*axes, weight_col) if name]
        blocks = (
            filter_finite_points(points, axes)
            .select(columns)
            .mapInArrow(kernels.pack, "block binary")
        )
        self._blocks = right_sized(blocks, growth=0.25)
        self._tasks = self._blocks.rdd.getNumPartitions()

    def __enter__(self) -> "PointBlocks":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def totals(
        self, centre_sets: Sequence[Centres], scale: np.ndarray | None = None
    ) -> list[ClusterTotals]:
        """Aggregate the points by nearest finite centre for every centre set, in a single pass.

        If `scale` is given, each coordinate difference is divided by its axis's scale before computing distances.
        """
        finite_masks = [
            np.isfinite(centres.positions).all(axis=1) for centres in centre_sets
        ]
        position_sets = [
            centres.positions[mask]
            for centres, mask in zip(centre_sets, finite_masks)
            if mask.any()
        ]
        finite_indices = np.flatnonzero(np.concatenate(finite_masks))
        totals = np.zeros((sum(map(len, centre_sets)), len(self._totals)))
        for slot, *subtotal in self._subtotals(position_sets, scale):
            totals[finite_indices[slot]] += subtotal
        totals_by_set = np.split(
            totals, np.cumsum([len(centres) for centres in centre_sets])[:-1]
        )
        return [
            ClusterTotals(part[:, 0].astype(np.int64), part[:, 1], part[:, 2:])
            for part in totals_by_set
        ]

    def _subtotals(
        self, position_sets: list[np.ndarray], scale: np.ndarray | None
    ) -> list:
        if not position_sets:
            return []
        kernel = partial(
            kernels.add_up,
            position_sets=position_sets,
            scale=scale,
            weighted=self._weighted,
        )
        subtotals = self._blocks.mapInArrow(
            kernel, ", ".join(["slot long", *[f"{c} double" for c in self._totals]])
        )
        if self._tasks * sum(map(len, position_sets)) > _MOST_GATHERED_SUBTOTALS:
            subtotals = subtotals.groupBy("slot").sum(*self._totals)
        return subtotals.collect()
