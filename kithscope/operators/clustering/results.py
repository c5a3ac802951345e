"""K-means results as DataFrames: centres, cluster assignments, convergence and quality metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, sqrt, when

from kithscope.functions.text import is_finite
from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.kmeans import (
    UNCHANGED_SHIFT,
    Iteration,
    Run,
    StopRule,
    fit,
)
from kithscope.operators.clustering.points import (
    PointBlocks,
    standard_deviations,
    with_nearest_centre,
)
from kithscope.operators.clustering.seeding import Clustering
from kithscope.plans.shapes import create_local_df
from kithscope.schemas import AXES

_POSITION_SCHEMA = ", ".join(f"{axis} double" for axis in AXES)


def centre_table(spark: SparkSession, centres: Centres) -> DataFrame:
    return create_local_df(spark, centres.rows(), f"cid string, {_POSITION_SCHEMA}")


def iteration_table(spark: SparkSession, iteration: Iteration) -> DataFrame:
    """Return each centre after an iteration, with its cluster size and shift."""
    rows = [
        (cid, size, *position, shift, shift <= UNCHANGED_SHIFT)
        for (cid, *position), size, shift in zip(
            iteration.centres.rows(), iteration.sizes, iteration.shifts
        )
    ]
    return create_local_df(
        spark,
        rows,
        f"cid string, n_points bigint, {_POSITION_SCHEMA}, shift double, unchanged boolean",
    )


def history_table(spark: SparkSession, run: Run) -> DataFrame:
    """Return the centres and shifts of every iteration. Iteration 0 holds the initial centres."""
    rows = [
        (iteration.number, *centre, iteration.shifts[i] if iteration.number else None)
        for iteration in run.history
        for i, centre in enumerate(iteration.centres.rows())
    ]
    return create_local_df(
        spark, rows, f"iteration int, cid string, {_POSITION_SCHEMA}, shift double"
    )


def convergence_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return each run's stop rule, convergence status and iteration count."""
    rows = [
        (
            *astuple(run.rule),
            run.converged,
            run.last.number,
            run.last.max_shift,
            run.last.unchanged_streak,
        )
        for run in runs
    ]
    outcome_schema = (
        "converged boolean, rounds_run int, max_shift_last double, unchanged_streak int"
    )
    return create_local_df(
        spark, rows, f"max_rounds int, threshold double, {outcome_schema}"
    )


def clustering_table(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """Return each fitted centre with its cluster size and sum of squared errors (SSE)."""
    centres, totals = clustering
    cluster_stats = zip(
        centres.positions.tolist(),
        totals.sizes.tolist(),
        totals.squared_errors.tolist(),
    )
    rows = [
        (i, *position, size, sse)
        for i, (position, size, sse) in enumerate(cluster_stats)
    ]
    return create_local_df(
        spark, rows, f"cluster_no int, {_POSITION_SCHEMA}, n_points bigint, sse double"
    )


def nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each finite point with the `cid` of its nearest centre and the `distance` to it."""
    labelled = with_nearest_centre(points, centres, "squared_distance")
    return labelled.withColumn("distance", sqrt("squared_distance")).drop(
        "squared_distance"
    )


def assignments(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each finite point with the `cid` and coordinates of its nearest centre."""
    return with_nearest_centre(
        points.select(*AXES), centres, *[f"c{axis}" for axis in AXES]
    )


def compare_start_sets(
    points: DataFrame, start_sets: Mapping[str, Centres], rule: StopRule = StopRule()
) -> DataFrame:
    """Fit from each set of initial centres and report the final SSE. All sets share each pass over the points."""
    with PointBlocks(points) as blocks:
        runs = fit(
            blocks, [Run.starting_at(initial, rule) for initial in start_sets.values()]
        )
        final_totals = blocks.totals([run.last.centres for run in runs])
    rows = [
        (
            name,
            len(initial),
            len(run.last.centres),
            run.last.number,
            run.converged,
            float(totals.squared_errors.sum()),
        )
        for (name, initial), run, totals in zip(start_sets.items(), runs, final_totals)
    ]
    schema = "set_name string, k_start int, k_final int, rounds_run int, converged boolean, sse double"
    return create_local_df(points.sparkSession, rows, schema)


def standardized_centres(
    points: DataFrame, initial_centres: Centres, rule: StopRule = StopRule()
) -> DataFrame:
    """Fit with distances and shifts measured in standard deviations. Centres stay in the original units."""
    with PointBlocks(points) as blocks:
        [run] = fit(
            blocks,
            [Run.starting_at(initial_centres, rule)],
            scale=standard_deviations(points),
        )
    return iteration_table(points.sparkSession, run.last).select(
        "cid", *AXES, "n_points"
    )


def cluster_quality(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size, SSE, radius and simplified (centre-based) silhouette score."""
    nearest = sqrt("squared_distance")
    runner_up = sqrt("squared_runner_up")
    silhouette = when(
        (runner_up > 0) & is_finite(runner_up), (runner_up - nearest) / runner_up
    ).otherwise(0.0)
    return (
        with_nearest_centre(
            points.select(*AXES), centres, "squared_distance", "squared_runner_up"
        )
        .groupBy("cid")
        .agg(
            count("*").alias("n_points"),
            F.sum("squared_distance").alias("sse"),
            F.max(nearest).alias("radius"),
            avg(silhouette).alias("silhouette"),
        )
    )


def cluster_outliers(
    points: DataFrame, centres: Centres, factor: float = 3.0
) -> DataFrame:
    """Return the points further from their centre than `factor` times the cluster's root mean square distance."""
    labelled = with_nearest_centre(points.select(*AXES), centres, "squared_distance")
    cluster_rms = labelled.groupBy("cid").agg(
        sqrt(avg("squared_distance")).alias("cluster_rms")
    )
    # Safe to broadcast: there is one row per centre, and the number of centres is bounded.
    return (
        labelled.join(broadcast(cluster_rms), "cid")
        .select(*AXES, "cid", sqrt("squared_distance").alias("distance"), "cluster_rms")
        .filter(col("distance") > factor * col("cluster_rms"))
    )
