"""Influence metrics on the follow graph: PageRank and breadth-first reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from kithscope.operators.network import distinct_follows, count_rows_per_id
from kithscope.plans.shapes import union_all
from kithscope.plans.sizing import fits_broadcast
from kithscope.plans.skew import RepeatedLookup, prefilter_for_join
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    materialized,
    release,
)

_LEVELS_PER_TABLE = 12


def influence_rank(
    follows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct follows and return (id, score). Scores start at 1 and keep a mean of 1.

    The score of dangling nodes (users who follow nobody) is redistributed evenly across all users. It is
    summed while an iteration's scores are materialized, so each iteration is a single pass.
    """
    edges = materialize(distinct_follows(follows).drop("since"))
    is_dangling = col("n_follows") == 0
    endpoints = edges.select(posexplode(array("id1", "id2")).alias("end", "id"))
    out_degrees = endpoints.groupBy("id").agg(
        count_if(col("end") == 0).alias("n_follows")
    )
    users, metrics = materialize_with_metrics(
        out_degrees, n=count("*"), idle=count_if(is_dangling)
    )
    scores = users.withColumn("score", lit(1.0))
    n_users = metrics["n"]
    with RepeatedLookup(edges, "id1") as edge_lookup:
        for _ in range(iterations if n_users else 0):
            contributions = scores.filter(~is_dangling).selectExpr(
                "id AS id1", "score / n_follows AS share"
            )
            incoming_score = (
                coalesce(F.sum("share"), lit(0.0)) + (metrics["idle"] or 0) / n_users
            )
            updated_scores = (
                union_all(
                    [
                        users,
                        edge_lookup.join(contributions).selectExpr(
                            "id2 AS id", "share"
                        ),
                    ]
                )
                .groupBy("id")
                .agg(
                    F.max("n_follows").alias("n_follows"),
                    (1 - damping + damping * incoming_score).alias("score"),
                )
            )
            previous_scores = scores
            scores, metrics = materialize_with_metrics(
                updated_scores, idle=F.sum(when(is_dangling, col("score")))
            )
            release(previous_scores)
    release(edges)
    return scores.select("id", "score")


def follower_reach_hops(follows: DataFrame) -> DataFrame:
    """Return (id, hops, via_id) for every user reachable from the most followed user through followers.

    `via_id` is the smallest followed id that is one hop closer to the source. The breadth-first search
    runs until the frontier is empty.
    """
    edges = materialize(distinct_follows(follows).drop("since"))
    source = (
        count_rows_per_id(edges, "id2", "followers")
        .orderBy(desc("followers"), "id")
        .limit(1)
    )
    frontier, frontier_size = materialize_counted(
        source.selectExpr("id", "0 AS hops", "CAST(NULL AS bigint) AS via_id")
    )
    levels, hops = [frontier], 0
    with RepeatedLookup(edges, "id2") as edge_lookup:
        while frontier_size:
            hops += 1
            reached = (
                edge_lookup.join(frontier.selectExpr("id AS id2"))
                .groupBy(col("id1").alias("id"))
                .agg(lit(hops).alias("hops"), F.min("id2").alias("via_id"))
            )
            frontier, frontier_size = _materialize_frontier(
                reached, union_all(levels).select("id")
            )
            if len(levels) >= _LEVELS_PER_TABLE:
                merged = materialize(union_all(levels))
                release(*levels)
                levels = [merged]
            levels.append(frontier)
    release(edges)
    return union_all(levels)


def _materialize_frontier(
    reached: DataFrame, visited: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count the reached nodes that have not been visited yet.

    Most hops occur in the long tail of the search, when nearly every node has been visited. The few reached
    ids prefilter `visited` at scan time, which avoids reshuffling all of it on every hop.
    """
    if fits_broadcast(visited):
        return materialize_counted(reached.join(visited, "id", "left_anti"))
    with materialized(reached) as candidates:
        return materialize_counted(
            candidates.join(
                prefilter_for_join(visited, candidates, "id"), "id", "left_anti"
            )
        )
