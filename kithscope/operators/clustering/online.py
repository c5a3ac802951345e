"""Online K-means, which processes each point only once."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.points import PointBlocks


@dataclass(frozen=True)
class OnlineKMeans:
    """The centres at the start of the current delivery, with cumulative point counts and coordinate sums."""

    standing: Centres
    sizes: np.ndarray
    sums: np.ndarray

    @classmethod
    def starting_at(cls, initial_centres: Centres) -> "OnlineKMeans":
        if not initial_centres:
            raise ValueError("K-means needs at least one start centre")
        return cls(
            initial_centres,
            np.zeros(len(initial_centres), np.int64),
            np.zeros_like(initial_centres.positions),
        )

    @property
    def centres(self) -> Centres:
        """The current cluster means. Empty clusters keep their previous position."""
        sizes = self.sizes[:, None]
        means = self.sums / np.maximum(sizes, 1)
        return Centres(
            self.standing.ids, np.where(sizes > 0, means, self.standing.positions)
        )

    def moved(self) -> "OnlineKMeans":
        """Finalise the current delivery, so that later points are assigned to the updated centres."""
        return OnlineKMeans(self.centres, self.sizes, self.sums)

    def after(self, points: DataFrame) -> "OnlineKMeans":
        """Accumulate points of the current delivery without moving the centres. Points are never reassigned."""
        with PointBlocks(points) as blocks:
            [batch_totals] = blocks.totals([self.standing])
        return OnlineKMeans(
            self.standing,
            self.sizes + batch_totals.sizes,
            self.sums + batch_totals.sums,
        )
