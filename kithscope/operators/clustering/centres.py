"""A set of cluster centres. It is serialised with every task, so its size is capped."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kithscope.schemas import AXES

MAX_CENTRES = 100_000


@dataclass(frozen=True, eq=False)
class Centres:
    """Centre ids and positions, one row per centre. Distance ties go to the earlier centre; ids may repeat."""

    ids: tuple[str, ...]
    positions: np.ndarray

    @classmethod
    def from_rows(
        cls, rows: Iterable[Sequence], dimensions: int = len(AXES)
    ) -> "Centres":
        """Build centres from (cid, coordinates...) tuples."""
        rows = list(rows)
        positions = np.array([row[1:] for row in rows], dtype=float).reshape(
            len(rows), dimensions
        )
        return cls(tuple(row[0] for row in rows), positions)

    @classmethod
    def from_table(cls, centres_df: DataFrame, order_col: str) -> "Centres":
        """Collect centres from a DataFrame of `cid` and coordinates, sorted by `order_col`."""
        rows = (
            centres_df.orderBy(order_col)
            .limit(MAX_CENTRES + 1)
            .select("cid", *AXES)
            .collect()
        )
        if len(rows) > MAX_CENTRES:
            raise ValueError(f"K-means takes at most {MAX_CENTRES} centres")
        return cls.from_rows(rows)

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centres":
        return cls(tuple(f"c{i}" for i in range(len(positions))), positions)

    def __len__(self) -> int:
        return len(self.ids)

    def rows(self) -> list[tuple]:
        return [
            (cid, *position) for cid, position in zip(self.ids, self.positions.tolist())
        ]

    def finite(self) -> "Centres":
        """Return the centres whose coordinates are all finite; only these can be assigned points."""
        finite_indices = np.flatnonzero(np.isfinite(self.positions).all(axis=1))
        return Centres(
            tuple(self.ids[i] for i in finite_indices), self.positions[finite_indices]
        )


def get_initial_centres(centres_df: DataFrame, set_name: str) -> Centres:
    """Return the named set from a table of initial centres."""
    return Centres.from_table(
        centres_df.filter(centres_df["set_name"] == set_name), "centre_no"
    )
