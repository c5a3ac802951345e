"""Segment users by clustering their follower, follow, action and page visit counts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.points import (
    standard_deviations,
    with_nearest_centre,
)
from kithscope.operators.clustering.seeding import fit_clusters
from kithscope.operators.network import with_row_count

COUNT_COLUMNS = ("followers", "follows_made", "actions", "visits")
_FEATURE_COLUMNS = tuple(f"log_{name}" for name in COUNT_COLUMNS)


class SegmentModel(NamedTuple):
    """The scaling divisor for each log-transformed count, and the segment centres in the scaled feature space."""

    scale: dict[str, float]
    centres: Centres


def compute_usage_counts(
    profiles: DataFrame, follows: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each profile's id with the four `COUNT_COLUMNS`."""
    counts = profiles.select("id")
    sources = [
        (follows, "id2"),
        (follows, "id1"),
        (activity, "by_who"),
        (activity, "what_page"),
    ]
    for name, (df, id_column) in zip(COUNT_COLUMNS, sources):
        counts = with_row_count(counts, df, id_column, name)
    return counts


def _with_features(counts: DataFrame, scale: dict[str, float]) -> DataFrame:
    return counts.withColumns(
        {
            feature: log1p(name) / scale[name]
            for feature, name in zip(_FEATURE_COLUMNS, COUNT_COLUMNS)
        }
    )


def fit_segment_model(counts: DataFrame, k: int = 6) -> SegmentModel:
    """Cluster `compute_usage_counts` output on standardised log counts, so outliers do not dominate the segments."""
    log_counts = _with_features(counts, dict.fromkeys(COUNT_COLUMNS, 1.0))
    scale = dict(
        zip(COUNT_COLUMNS, standard_deviations(log_counts, _FEATURE_COLUMNS).tolist())
    )
    # Round the scale so that neither it nor the candidate sampling depends on floating-point summation order.
    scale = {name: float(f"{stddev:.10g}") for name, stddev in scale.items()}
    return SegmentModel(
        scale, fit_clusters(_with_features(counts, scale), k, _FEATURE_COLUMNS).centres
    )


def assign_segments(counts: DataFrame, model: SegmentModel) -> DataFrame:
    """Add the index of the nearest `segment` to `compute_usage_counts` output, including for unseen users."""
    indexed_centres = Centres(
        tuple(map(str, range(len(model.centres)))), model.centres.positions
    )
    assigned = with_nearest_centre(
        _with_features(counts, model.scale), indexed_centres, axes=_FEATURE_COLUMNS
    )
    return assigned.select(*counts.columns, col("cid").cast("int").alias("segment"))
