"""NumPy kernels that K-means tasks run on Arrow batches of points.

As a column expression, the nearest-centre search grows with the number of centres until the JVM stops
compiling it, and it would be recompiled whenever the centres change. NumPy avoids both costs.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def find_nearest(
    points: np.ndarray,
    positions: np.ndarray,
    scale: np.ndarray | None = None,
    runner_up: bool = False,
):
    """Return the index of each point's nearest centre and its squared distance. `points` has one row per axis.

    Also returns the squared distance to the second-nearest centre if `runner_up` is set. Ties go to
    the earlier centre. Differences are taken before squaring, so that ties are exact.
    """
    n_points = points.shape[1]
    labels = np.zeros(n_points, np.int32)
    best = np.full(n_points, np.inf)
    second_best = np.full(n_points, np.inf)
    diffs = np.empty_like(points)
    sq_distances = np.empty(n_points)
    with np.errstate(over="ignore", invalid="ignore"):
        for centre_index, position in enumerate(positions):
            np.subtract(points, position[:, None], out=diffs)
            if scale is not None:
                diffs /= scale[:, None]
            np.square(diffs, out=diffs).sum(axis=0, out=sq_distances)
            np.putmask(labels, sq_distances < best, centre_index)
            if runner_up:
                np.minimum(second_best, np.maximum(sq_distances, best), out=second_best)
            np.minimum(best, sq_distances, out=best)
    return labels, best, second_best


def _to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy() for name in columns])


def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of doubles into a single binary value."""
    for batch in batches:
        yield pa.record_batch(
            {"block": [_to_matrix(batch, batch.schema.names).tobytes()]}
        )


def add_up(
    batches: Batches,
    position_sets: Sequence[np.ndarray],
    scale: np.ndarray | None,
    weighted: bool,
) -> Iterator[pa.RecordBatch]:
    """Aggregate packed blocks into one row per centre: total weight, squared error and coordinate sums."""
    dimensions = position_sets[0].shape[1]
    totals = [np.zeros((dimensions + 2, len(positions))) for positions in position_sets]
    for batch in batches:
        for block in batch.column("block"):
            values = np.frombuffer(block.as_buffer()).reshape(dimensions + weighted, -1)
            points = values[:dimensions]
            weights = values[-1] if weighted else np.ones(values.shape[1])
            for positions, total in zip(position_sets, totals):
                labels, sq_distances, _ = find_nearest(points, positions, scale)
                for row, term in enumerate([1.0, sq_distances, *points]):
                    total[row] += np.bincount(labels, term * weights, len(positions))
    stacked = np.concatenate(totals, axis=1)
    columns = {f"total_{row}": values for row, values in enumerate(stacked)}
    yield pa.record_batch({"slot": np.arange(stacked.shape[1]), **columns})


def label(
    batches: Batches,
    axes: Sequence[str],
    ids: Sequence[str],
    positions: np.ndarray,
    wanted: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Append the nearest-centre columns listed in `wanted` to each batch."""
    centre_ids = pa.array(ids, pa.string())
    for batch in batches:
        labels, best, second_best = find_nearest(
            _to_matrix(batch, axes), positions, runner_up="squared_runner_up" in wanted
        )
        columns = {
            "cid": centre_ids.take(labels),
            "squared_distance": best,
            "squared_runner_up": second_best,
        }
        columns.update(
            {f"c{axis}": positions[labels, i] for i, axis in enumerate(axes)}
        )
        for name in wanted:
            batch = batch.append_column(name, pa.array(columns[name]))
        yield batch
