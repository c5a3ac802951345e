"""Recommend pages that users have not visited yet.

Candidates come from four sources, recorded in `reason`: popular pages, pages visited by the owners of pages that
the user visits, pages whose owner visits the user, and the user's own page. A model predicts visit probability
from source and strength, and a page gets its highest score across sources. As long as the score increases with
strength, the top `k` per source contain the overall top `k`, which avoids scoring every user against all pages.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, log, when

from kithscope.operators.graph.kernels import Ranking
from kithscope.operators.graph.overlap import find_strongest_links
from kithscope.operators.learning.logistic import (
    AS_OF,
    HORIZON,
    LogisticModel,
    fit_logistic,
)
from kithscope.operators.network import distinct_visits
from kithscope.plans.ranking import get_top_k_per_group, with_running_totals
from kithscope.plans.shapes import union_all
from kithscope.plans.sizing import low_broadcast_threshold
from kithscope.plans.skew import explode_range, lookup_join
from kithscope.plans.workspace import materialize, materialize_counted, release

_PAIR = ["by_who", "what_page"]
_POPULAR = "popular"
_NEARBY = "visited_by_hosts"
_VISITOR = "visitor"
_OWN = "own_page"


class Recommendations(NamedTuple):
    """The recommended (by_who, place, what_page) rows, the popularity baseline, and the model."""

    rows: DataFrame
    baseline: DataFrame
    model: LogisticModel


def recommend_pages(
    activity: DataFrame, k: int = 10, as_of: int = AS_OF, horizon: int = HORIZON
) -> Recommendations:
    """Recommend each user's top `k` unvisited pages, considering only users and pages seen before `as_of`."""
    history = activity.filter(col("action_time") < as_of).dropna(subset=_PAIR)
    is_recent = col("action_time") >= as_of - horizon
    with low_broadcast_threshold(activity.sparkSession):
        model = _fit_ranking_model(
            _generate_candidates(history.filter(~is_recent), k),
            history.filter(is_recent),
        )
        candidates = _generate_candidates(history, k)
    scored = (
        candidates.withColumns(_feature_columns())
        .groupBy(_PAIR)
        .agg(F.max(model.probability()).alias("score"))
    )
    top_k = get_top_k_per_group(scored, "by_who", k, desc("score"), "what_page").select(
        "by_who", "place", "what_page"
    )
    return Recommendations(
        top_k, candidates.filter(col("reason") == _POPULAR).select(_PAIR), model
    )


def count_hits(
    future_activity: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Count how many (by_who, what_page) pairs of each named recommendation list occur in `future_activity`."""
    combined = union_all(
        df.select(*_PAIR, lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    hit_counts = [
        count_if(col("hit") & (col("list") == name)).alias(name)
        for name in recommendations
    ]
    with low_broadcast_threshold(future_activity.sparkSession):
        return (
            _with_hit_label(combined, future_activity).agg(*hit_counts).first().asDict()
        )


def _with_hit_label(pairs: DataFrame, future_activity: DataFrame) -> DataFrame:
    return pairs.join(
        distinct_visits(future_activity).withColumn("hit", lit(True)), _PAIR, "left"
    ).fillna({"hit": False})


def _feature_columns() -> dict[str, Column]:
    """Return indicator and log-strength features by candidate source, with popular pages as the reference category."""
    indicators = {
        source: col("reason") == source for source in (_NEARBY, _VISITOR, _OWN)
    }
    log_strengths = {
        f"{source}_strength": when(col("reason") == source, log("strength")).otherwise(
            0.0
        )
        for source in (_POPULAR, _NEARBY, _VISITOR)
    }
    return indicators | log_strengths


def _fit_ranking_model(
    candidates: DataFrame, future_activity: DataFrame
) -> LogisticModel:
    features = _feature_columns()
    training = (
        _with_hit_label(candidates, future_activity)
        .groupBy("reason", "strength", "hit")
        .count()
    )
    model = fit_logistic(
        training.withColumns(features), list(features), "hit", copies="count"
    )
    release(candidates)
    return model


def _as_candidates(
    df: DataFrame, source: str, user_column: str, page_column: str, strength_expr: str
) -> DataFrame:
    return df.selectExpr(
        user_column, page_column, f"'{source}'", f"double({strength_expr})"
    ).toDF(*_PAIR, "reason", "strength")


def _generate_candidates(history: DataFrame, k: int) -> DataFrame:
    """Return (by_who, what_page, reason, strength) for each user's top `k` unvisited pages per candidate source."""
    visits = materialize(history.groupBy(_PAIR).agg(count("*").alias("n")))
    # If a user has visited n pages, their k most popular unvisited pages are within the overall top n + k.
    users, n_users = materialize_counted(
        visits.groupBy("by_who").agg((count("*") + k).alias("depth"))
    )
    popularity = visits.groupBy("what_page").agg(
        (count("*") / max(n_users, 1)).alias("share")
    )
    pages = materialize(
        with_running_totals(popularity, [desc("share"), col("what_page")], rank=lit(1))
    )
    popular = _as_candidates(
        lookup_join(explode_range(users, "depth", "rank"), pages, "rank"),
        _POPULAR,
        *_PAIR,
        "share",
    )

    visitor_pages = _as_candidates(visits, _VISITOR, "what_page", "by_who", "n")
    own_pages = _as_candidates(users, _OWN, "by_who", "by_who", "1")
    personalized = lookup_join(
        visitor_pages.union(own_pages), users, "by_who", "left_semi"
    )
    personalized = lookup_join(
        personalized, pages, "what_page", "left_semi", skew_of=visitor_pages
    )
    unvisited = union_all([popular, personalized]).join(visits, _PAIR, "left_anti")
    top_k = get_top_k_per_group(
        unvisited, ["by_who", "reason"], k, desc("strength"), "what_page"
    ).drop("place")

    visit_edges = visits.filter(col("by_who") != col("what_page")).select(_PAIR)
    hops = visit_edges.toDF("origin", "via"), visit_edges.toDF("via", "target")
    two_hop_links = find_strongest_links(*hops, Ranking(k, only_indirect=True))
    candidates = materialize(
        union_all(
            [top_k, _as_candidates(two_hop_links, _NEARBY, "origin", "target", "links")]
        )
    )
    release(visits, users, pages, two_hop_links)
    return candidates
