"""Streaming jobs that cluster points. Sources, targets and restarts work as in `kithscope.streaming.activity`."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithscope import schemas
from kithscope.jobs.clustering import read_initial_centres
from kithscope.operators import parsing
from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.online import OnlineKMeans
from kithscope.operators.clustering.results import nearest_centre
from kithscope.plans.shapes import create_local_df, union_all
from kithscope.plans.workspace import materialized
from kithscope.schemas import AXES
from kithscope.sources.tables import AppendTable, KeyedTable
from kithscope.streaming.runner import FileStream, Pace


def cluster_totals(
    spark: SparkSession,
    points: str,
    centres: str,
    target: str,
    *,
    start_name: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Write each incoming point with its nearest fixed centre, and maintain per-cluster size and distance statistics."""
    source = FileStream(spark, points, schemas.POINTS, target, pace)
    assignments = nearest_centre(
        source.rows, read_initial_centres(spark, centres, start_name)
    )
    labelled_points = AppendTable(spark, f"{target}/points", assignments.schema)
    schema = "cid string, n_points bigint, sum_distance double, max_distance double"
    totals = KeyedTable(spark, f"{target}/totals", schema, key=["cid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_points.write(batch_id, batch_df)
        increments = labelled_points.read_batches([batch_id]).selectExpr(
            "cid",
            "1L AS n_points",
            "distance AS sum_distance",
            "distance AS max_distance",
        )
        by_cluster = union_all([totals.read(before=batch_id), increments]).groupBy(
            "cid"
        )
        sum_aggs = [F.sum(name).alias(name) for name in ("n_points", "sum_distance")]
        totals.replace_all(
            batch_id,
            by_cluster.agg(*sum_aggs, F.max("max_distance").alias("max_distance")),
        )

    source.run(assignments, "append", process_batch)
    return totals.read().selectExpr(
        "cid", "n_points", "sum_distance / n_points AS mean_distance", "max_distance"
    )


class _CentreStateStore:
    """Versioned online K-means state. Each version records the last applied (micro-batch ID, `batch_no`)."""

    def __init__(self, spark: SparkSession, path: str, start: Centres):
        position_ddl = ", ".join(f"{axis} double" for axis in AXES)
        state_ddl = "n_points bigint, sums array<double>, standing array<double>"
        self._states = AppendTable(
            spark,
            path,
            f"applied array<bigint>, slot int, cid string, {position_ddl}, {state_ddl}",
        )
        if rows := sorted(self.latest().collect(), key=lambda row: row["slot"]):
            sizes, sums, assignment_positions = (
                np.array([row[name] for row in rows])
                for name in ("n_points", "sums", "standing")
            )
            self.model = OnlineKMeans(
                Centres(start.ids, assignment_positions), sizes, sums
            )
            self.applied = tuple(rows[0]["applied"])
        else:
            self.save(OnlineKMeans.starting_at(start), applied=())

    def latest(self) -> DataFrame:
        return self._states.read_batches(self._states.batches()[-1:])

    def save(self, model: OnlineKMeans, applied: tuple[int, ...]) -> None:
        clusters = zip(
            model.centres.rows(),
            model.sizes.tolist(),
            model.sums.tolist(),
            model.standing.positions.tolist(),
        )
        rows = [
            (applied, index, *centre, *state_values)
            for index, (centre, *state_values) in enumerate(clusters)
        ]
        state_df = create_local_df(self._states.spark, rows, self._states.schema)
        self._states.write(
            max(self._states.batches(), default=-1) + 1, state_df.coalesce(1)
        )
        self.model, self.applied = model, applied


def kmeans_online(
    spark: SparkSession,
    lines: str,
    centres: str,
    target: str,
    *,
    start_name: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each centre to the running mean of its assigned points, one input batch (`batch_no`) at a time.

    An input batch may span any number of files, micro-batches and restarts: it stays open, and is assigned to the
    same centres, until a higher `batch_no` arrives. Late points for a closed input batch fail the job. State is
    saved after each (micro-batch, input batch) pair, so a replayed micro-batch skips the pairs already applied.
    """
    source = FileStream(spark, lines, schemas.LINES, target, pace)
    state_store = _CentreStateStore(
        spark, f"{target}/centres", read_initial_centres(spark, centres, start_name)
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with materialized(batch_df) as points:
            for batch_no in parsing.get_batch_numbers(points):
                if (micro_batch_id, batch_no) <= state_store.applied:
                    continue
                open_batch_no = (
                    state_store.applied[1] if state_store.applied else batch_no
                )
                if batch_no < open_batch_no:
                    raise ValueError(
                        f"points of delivery {batch_no} arrived after delivery {open_batch_no} began"
                    )
                model = (
                    state_store.model.moved()
                    if batch_no > open_batch_no
                    else state_store.model
                )
                state_store.save(
                    model.after(points.filter(col("batch_no") == batch_no)),
                    applied=(micro_batch_id, batch_no),
                )

    source.run(
        parsing.get_accepted_rows(parsing.parse_points(source.rows), "batch_no"),
        "append",
        process_batch,
    )
    return state_store.latest().select("cid", *AXES, "n_points")
