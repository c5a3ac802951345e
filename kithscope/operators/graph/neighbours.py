"""Exact nearest neighbours by shared links, for related pages and follow suggestions."""

from pyspark.sql import DataFrame

from kithscope.operators.graph.kernels import Ranking
from kithscope.operators.graph.overlap import find_most_similar, find_strongest_links
from kithscope.operators.network import distinct_follows, distinct_visits
from kithscope.plans.workspace import materialized


def co_visited_pages(activity: DataFrame, k: int = 5, min_common: int = 3) -> DataFrame:
    """Return each page's top `k` pages by Jaccard similarity of visitors, with at least `min_common` shared visitors."""
    with materialized(distinct_visits(activity)) as visits:
        related = find_most_similar(visits.toDF("via", "target"), k, min_common)
    return related.toDF(
        "what_page", "place", "other_page", "common_visitors", "similarity"
    )


def follow_suggestions(follows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` accounts each user does not yet follow, ranked by how many of their followees follow them."""
    with materialized(distinct_follows(follows).drop("since")) as edges:
        top_k = find_strongest_links(
            edges.toDF("origin", "via"),
            edges.toDF("via", "target"),
            Ranking(k, only_indirect=True),
        )
    return top_k.drop("strength").toDF("id", "place", "suggested_id", "n_links")
