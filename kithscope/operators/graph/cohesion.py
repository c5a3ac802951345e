"""Network cohesion: triangle counts, connected components and community detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kithscope.operators.network import (
    symmetrize_edges,
    get_endpoint_ids,
    build_undirected_edges,
    with_endpoint_attributes,
)
from kithscope.operators.reciprocity import friendships
from kithscope.plans.shapes import union_all, with_columns_computed_once
from kithscope.plans.sizing import fits_broadcast
from kithscope.plans.skew import RepeatedLookup, lookup_join, spread
from kithscope.plans.two_step import PATHS_PER_ROW
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialized,
    release,
)


def follow_triangles(follows: DataFrame) -> DataFrame:
    """Return each user's undirected degree, triangle count and local clustering coefficient."""
    edges = materialize(build_undirected_edges(follows).select("id1", "id2"))
    degrees = materialize(
        get_endpoint_ids(edges).groupBy("id").agg(count("*").alias("neighbours"))
    )
    max_triangles = col("neighbours") / 2 * (col("neighbours") - 1)
    return (
        degrees.join(_count_triangles_per_id(edges, degrees), "id", "left")
        .fillna(0, ["triangles"])
        .withColumn(
            "coefficient", coalesce(try_divide("triangles", max_triangles), lit(0.0))
        )
    )


def _count_triangles_per_id(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per node, finding each once by intersecting the adjacency lists of its two lowest-degree nodes.

    Edges are oriented from lower to higher degree. This bounds each adjacency list at sqrt(2 * edge count)
    entries and leaves the lists of the highest-degree nodes almost empty.
    """
    id1_is_low = col("neighbours1") <= col("neighbours2")
    low = when(id1_is_low, col("id1")).otherwise(col("id2"))
    high = when(id1_is_low, col("id2")).otherwise(col("id1"))
    adjacency = (
        with_endpoint_attributes(edges, degrees)
        .groupBy(low.alias("low"))
        .agg(collect_list(high).alias("above_low"))
    )
    adjacency = materialize(adjacency)

    middle = explode("above_low").alias("middle")
    oriented_edges = spread(adjacency, "low", growth=PATHS_PER_ROW).select("*", middle)
    oriented_edges = lookup_join(
        oriented_edges,
        adjacency.toDF("middle", "above_middle"),
        "middle",
        skew_of=adjacency.select(middle),
    )
    triangles = with_columns_computed_once(
        oriented_edges, tops=array_intersect("above_low", "above_middle")
    ).filter(size("tops") > 0)

    nodes = posexplode(concat(array("low", "middle"), "tops")).alias("corner", "id")
    weight = when(col("corner") < 2, col("n_tops")).otherwise(1)
    return (
        triangles.select(size("tops").alias("n_tops"), nodes)
        .groupBy("id")
        .agg(F.sum(weight).alias("triangles"))
    )


def friend_groups(follows: DataFrame) -> DataFrame:
    """Return (id, group_id, group_size) for connected components of mutual follows, labelled by their smallest id."""
    labels = _compose_labels(_contract_components(friendships(follows)))
    components = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, components, "label").select(
        "id", "group_id", "group_size"
    )


def _contract_components(edges: DataFrame) -> list[DataFrame]:
    """Contract each connected component to one node and return the (id, label) mapping from every iteration.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): each node maps to the node with the lowest hash
    among itself and its neighbours, with a new hash seed per iteration. The graph shrinks by a constant
    factor per iteration, even along long chains.
    """
    edges, n_edges = materialize_counted(edges)
    mappings: list[DataFrame] = []
    while n_edges or not mappings:
        src_hash, dst_hash = (
            xxhash64(lit(len(mappings)), id_col) for id_col in ("id1", "id2")
        )
        representative = min_by(
            when(src_hash < dst_hash, col("id1")).otherwise(col("id2")),
            least(src_hash, dst_hash),
        )
        mappings.append(
            materialize(
                symmetrize_edges(edges)
                .groupBy(col("id1").alias("id"))
                .agg(representative.alias("label"))
            )
        )
        contracted, n_edges = materialize_counted(
            with_endpoint_attributes(edges, mappings[-1])
            .filter(col("label1") != col("label2"))
            .select(
                least("label1", "label2").alias("id1"),
                greatest("label1", "label2").alias("id2"),
            )
            .distinct()
        )
        release(edges)
        edges = contracted
    release(edges)
    return mappings


def _compose_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the contraction mappings into a final label for each id.

    Composing in reverse order joins each large mapping once. Broadcastable mappings share a single pass.
    """

    def relabel(labels: DataFrame, next_mapping: DataFrame) -> DataFrame:
        joined = lookup_join(
            labels, next_mapping.toDF("label", "next_label"), "label", "left"
        )
        return joined.select("id", coalesce("next_label", "label").alias("label"))

    pending: list[DataFrame] = []
    for mapping in reversed(mappings):
        pending.insert(0, mapping)
        if mapping is mappings[0] or not fits_broadcast(mapping):
            composed = materialize(reduce(relabel, pending))
            release(*pending)
            pending = [composed]
    return pending[0]


def follow_communities(follows: DataFrame, iterations: int = 10) -> DataFrame:
    """Return (id, community, community_size) using synchronous label propagation over mutual follows.

    In each iteration, every user takes the most frequent label among their friends and themselves, with
    ties broken by smallest label. Votes are aggregated by user and label to avoid collecting adjacency lists.
    """
    with materialized(friendships(follows)) as pairs:
        friends = symmetrize_edges(pairs).toDF("id", "voter")
        edges = materialize(
            union_all(
                [friends, friends.select("id", col("id").alias("voter")).distinct()]
            )
        )
    labels = edges.filter(col("id") == col("voter")).toDF("id", "label")
    top_label = min_by("label", struct(-col("count"), "label"))
    with RepeatedLookup(edges, "voter") as edge_lookup:
        for _ in range(iterations):
            votes = (
                edge_lookup.join(labels.toDF("voter", "label"))
                .groupBy("id", "label")
                .count()
            )
            previous_labels, labels = labels, materialize(
                votes.groupBy("id").agg(top_label.alias("label"))
            )
            release(previous_labels)
    release(edges)
    sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    return lookup_join(labels, sizes, "label").select(
        "id", col("label").alias("community"), "community_size"
    )
