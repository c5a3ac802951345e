"""K-means with user-supplied initial centres.

Each iteration assigns every point to its nearest centre and updates each centre to the mean of its points.
Empty clusters are dropped. Ties go to the earlier initial centre in the first iteration, and to the first
`cid` in byte order after that. Spark ML's K-means supports neither these rules nor custom initial centres.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.points import ClusterTotals, PointBlocks

# A run converges after UNCHANGED_ITERATIONS consecutive iterations with no shift above UNCHANGED_SHIFT.
UNCHANGED_SHIFT = 1e-9
UNCHANGED_ITERATIONS = 2


@dataclass(frozen=True)
class StopRule:
    """Stop once no centre moves more than `threshold`, or after `max_rounds` iterations."""

    max_rounds: int = 20
    threshold: float = 0.001


@dataclass(frozen=True)
class Iteration:
    """The centres after an iteration, with each centre's shift and cluster size.

    Iteration 0 is the initial state and has neither. Iterations restored from files have no sizes.
    """

    number: int
    centres: Centres
    shifts: tuple[float, ...] = ()
    sizes: tuple[int, ...] = ()
    unchanged_streak: int = 0

    @property
    def max_shift(self) -> float:
        return max(self.shifts, default=0.0) if self.number else math.inf

    def moved_to(
        self, centres: Centres, scale: np.ndarray | None = None
    ) -> "Iteration":
        """Return the next iteration. The shift of a duplicate initial `cid` is measured from its last occurrence."""
        previous_positions = dict(zip(self.centres.ids, self.centres.positions))
        deltas = [
            position - previous_positions[cid]
            for cid, position in zip(centres.ids, centres.positions)
        ]
        shifts = tuple(
            math.hypot(*(delta if scale is None else delta / scale)) for delta in deltas
        )
        streak = (
            self.unchanged_streak + 1
            if all(shift <= UNCHANGED_SHIFT for shift in shifts)
            else 0
        )
        return Iteration(self.number + 1, centres, shifts, unchanged_streak=streak)

    def moved_to_means(
        self, totals: ClusterTotals, scale: np.ndarray | None = None
    ) -> "Iteration":
        """Return the next iteration, with centres at the cluster means. Clusters that share a `cid` are merged."""
        indices_by_cid: dict[str, list[int]] = {}
        for index in np.flatnonzero(totals.sizes):
            indices_by_cid.setdefault(self.centres.ids[index], []).append(index)
        ids = sorted(indices_by_cid, key=str.encode)
        sizes = tuple(int(totals.sizes[indices_by_cid[cid]].sum()) for cid in ids)
        means = [
            (cid, *totals.sums[indices_by_cid[cid]].sum(axis=0) / size)
            for cid, size in zip(ids, sizes)
        ]
        return replace(
            self.moved_to(Centres.from_rows(means, totals.sums.shape[1]), scale),
            sizes=sizes,
        )


@dataclass
class Run:
    """The iteration history and stop rule of one K-means run."""

    history: list[Iteration]
    rule: StopRule = StopRule()

    @classmethod
    def starting_at(
        cls, initial_centres: Centres, rule: StopRule = StopRule()
    ) -> "Run":
        if not initial_centres:
            raise ValueError("K-means needs at least one start centre")
        return cls([Iteration(0, initial_centres)], rule)

    @property
    def last(self) -> Iteration:
        return self.history[-1]

    @property
    def converged(self) -> bool:
        is_stable = (
            self.last.max_shift <= self.rule.threshold
            or self.last.unchanged_streak >= UNCHANGED_ITERATIONS
        )
        return self.last.number > 0 and is_stable

    @property
    def finished(self) -> bool:
        return self.converged or self.last.number >= self.rule.max_rounds


def iterate(
    points: PointBlocks, runs: Sequence[Run], scale: np.ndarray | None = None
) -> Iterator[list[Run]]:
    """Advance all unfinished runs with one pass over the points per iteration, yielding the updated runs.

    Runs with the same current centres, such as those that differ only in their stop rule, share the computation.
    """
    while active_runs := [run for run in runs if not run.finished]:
        current = {run.last.centres: run.last for run in active_runs}
        totals = dict(zip(current, points.totals(list(current), scale)))
        updated = {
            centres: last.moved_to_means(totals[centres], scale)
            for centres, last in current.items()
        }
        for run in active_runs:
            run.history.append(updated[run.last.centres])
        yield active_runs


def fit(
    points: PointBlocks, runs: Sequence[Run], scale: np.ndarray | None = None
) -> Sequence[Run]:
    """Iterate until every run has converged or reached its iteration limit."""
    for _ in iterate(points, runs, scale):
        pass
    return runs


def fit_centres(
    points: DataFrame, initial_centres: Centres, rule: StopRule = StopRule()
) -> Centres:
    """Fit a single run and return its final centres."""
    with PointBlocks(points) as blocks:
        return fit(blocks, [Run.starting_at(initial_centres, rule)])[0].last.centres
