"""Find the exact top-k targets for each origin by number of two-step paths.

The first hop is a materialized table of distinct (origin, via) edges and the second one of distinct (via, target)
edges. A non-hub via node's short target list is joined to its origins, and paths are counted within each task. Hubs,
the via nodes with long target lists, are excluded from this join. Their links are bounded by the hub counts of both
endpoints and counted exactly only for pairs that survive pruning on this bound. Targets reachable only through hubs
are handled by the `hubs` module.

The target lists make up most of the shuffle, so they are packed to a few bytes per path.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kithscope.operators.graph import kernels
from kithscope.operators.graph.hubs import count_shared_hubs, top_targets_via_hubs
from kithscope.operators.graph.kernels import PAIR_COLUMNS, Ranking
from kithscope.plans.ranking import get_top_k_per_group
from kithscope.plans.shapes import run_concurrently, union_all
from kithscope.plans.sizing import (
    fits_broadcast,
    low_broadcast_threshold,
    num_partitions_for_count,
)
from kithscope.plans.skew import HotKeys, lookup_join
from kithscope.plans.two_step import count_rows_per_join_key
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# Maximum list length, per via node or origin, that a single task processes in full.
MOST_LISTED = 512

# Paths per counting task and per shuffle map task, sized so that neither spills.
PATHS_PER_TASK = 1 << 20
_PATHS_PER_SENDER = 1 << 23

_PAIR = ["origin", "target"]


def find_strongest_links(
    first_hop: DataFrame, second_hop: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return each origin's top targets as a materialized (origin, place, target, links, strength) table."""
    with low_broadcast_threshold(first_hop.sparkSession):
        hubs, n_hubs, n_paths = _find_hubs_and_count_paths(
            count_rows_per_join_key(first_hop, second_hop)
        )
        origins, targets = run_concurrently(
            first_hop.sparkSession,
            partial(_summarize_endpoints, first_hop, hubs, "origin", "left", ranking),
            partial(_summarize_endpoints, second_hop, hubs, "target", "right", ranking),
        )
        target_lists = (
            _sized(lookup_join(second_hop, hubs, "via", "left_anti"), targets)
            .groupBy("via")
            .agg(_collect_targets(ranking, n_hubs))
        )
        packed_lists = materialize(
            target_lists.select("via", _pack_list_column("listed").alias("packed"))
        )
        enriched_edges = _sized(first_hop, origins)
        candidates = _generate_candidates(
            _join_target_lists(enriched_edges, first_hop, packed_lists, n_paths),
            ranking,
            n_hubs,
            n_paths,
        )
        if ranking.only_indirect:
            split_origin_edges = enriched_edges.filter(col("left_size") > MOST_LISTED)
            exclusions = split_origin_edges.selectExpr(
                "origin", "via AS target", f"{kernels.RULED_OUT}L AS links"
            )
            candidates = union_all([candidates, exclusions])
        top_k = _top_k_with_hubs(
            candidates, first_hop, origins, targets, ranking, n_hubs
        )
    release(hubs, origins, targets, packed_lists)
    return top_k


def find_most_similar(edges: DataFrame, k: int, min_links: int) -> DataFrame:
    """Like `find_strongest_links`, but rank by Jaccard similarity with materialized (via, target) edges as both hops.

    Link counts are symmetric in this case, so a high-degree origin receives only the high-degree targets of each
    list. Its other pairs are counted in full at their low-degree endpoint and then mirrored.
    """
    spark = edges.sparkSession
    ranking = Ranking(k, min_links, jaccard=True)
    with low_broadcast_threshold(spark):
        via_counts = (
            edges.groupBy("via")
            .count()
            .selectExpr("via", "count AS n_left", "count AS n_right")
        )
        hubs, n_hubs, n_paths = _find_hubs_and_count_paths(via_counts)
        targets = _summarize_endpoints(edges, hubs, "target", "right", ranking)
        enriched_edges = _sized(
            lookup_join(edges, hubs, "via", "left_anti"), targets
        ).filter(col("right_size") >= min_links)
        by_via = enriched_edges.repartition(
            num_partitions_for_count(spark, n_paths, _PATHS_PER_SENDER), "via"
        ).groupBy("via")
        edges_with_targets = _distribute_lists_to_members(
            by_via.agg(_collect_targets(ranking, n_hubs)), n_hubs
        )
        candidates = _generate_candidates(
            edges_with_targets, ranking, n_hubs, n_paths, mirrored=True
        )
        rename_map = dict(zip(PAIR_COLUMNS[3:], PAIR_COLUMNS[:3]))
        first_hop = edges.withColumnsRenamed(rename_map)
        origins = targets.withColumnsRenamed(rename_map)
        top_k = _top_k_with_hubs(
            candidates, first_hop, origins, targets, ranking, n_hubs
        )
    release(hubs, targets)
    return top_k


def _top_k_with_hubs(
    candidates: DataFrame,
    first_hop: DataFrame,
    origins: DataFrame,
    targets: DataFrame,
    ranking: Ranking,
    n_hubs: int,
) -> DataFrame:
    """Sum the candidates' partial counts, add their hub links, and materialize each origin's top k."""
    size_aggs = [F.max(name).alias(name) for name in PAIR_COLUMNS if name not in _PAIR]
    totals = candidates.groupBy(_PAIR).agg(F.sum("links").alias("links"), *size_aggs)
    pairs = totals.filter(
        col("links") + least("left_hubs", "right_hubs") >= ranking.min_links
    )
    intermediates = []
    if n_hubs:
        candidate_pairs = materialize(pairs)
        initial_top_k = materialize(
            _top_k_per_origin(
                count_shared_hubs(candidate_pairs, origins, targets, n_hubs), ranking
            )
        )
        hub_pairs = top_targets_via_hubs(
            _filter_unresolved_origins(origins, initial_top_k, ranking),
            targets,
            ranking,
        )
        eligible = hub_pairs.filter(col("origin") != col("target"))
        if ranking.only_indirect:
            eligible = eligible.join(
                first_hop.selectExpr("origin", "via AS target"), _PAIR, "left_anti"
            )
        by_pair = union_all([initial_top_k, eligible]).groupBy(_PAIR)
        pairs = by_pair.agg(
            *[F.max(name).alias(name) for name in ("links", "left_size", "right_size")]
        )
        intermediates = [candidate_pairs, initial_top_k, hub_pairs]
    top_k = materialize(
        _top_k_per_origin(pairs, ranking).select(
            "origin", "place", "target", "links", "strength"
        )
    )
    release(*intermediates)
    return top_k


def _top_k_per_origin(pairs: DataFrame, ranking: Ranking) -> DataFrame:
    strength = ranking.strength(col("links"), col("left_size"), col("right_size"))
    eligible = pairs.filter(col("links") >= ranking.min_links).withColumn(
        "strength", strength
    )
    return get_top_k_per_group(
        eligible, "origin", ranking.k, desc("strength"), "target"
    )


def _find_hubs_and_count_paths(via_counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the materialized hubs, the hub count, and the non-hub path count plus one per first-hop edge."""
    is_hub = col("n_right") > MOST_LISTED
    path_count = col("n_left") * when(is_hub, 1).otherwise(col("n_right") + 1)
    vias, metrics = materialize_with_metrics(via_counts, paths=F.sum(path_count))
    hubs, n_hubs = materialize_counted(
        vias.filter(is_hub).select("via", col("n_right").alias("count"))
    )
    release(vias)
    return hubs, n_hubs, metrics["paths"] or 0


def _summarize_endpoints(
    step: DataFrame, hubs: DataFrame, end: str, side: str, ranking: Ranking
) -> DataFrame:
    """Return the degree, hub count and sorted hub list of each origin or target.

    Unless ranking by Jaccard similarity, only endpoints that have a hub or are too large for one task need a row.
    """
    hub = when(col("count").isNotNull(), col("via"))
    flagged_edges = lookup_join(step, hubs, "via", "left")
    sizes = flagged_edges.groupBy(end).agg(
        count("*").alias(f"{side}_size"), count(hub).alias(f"{side}_hubs")
    )
    if not ranking.jaccard:
        sizes = sizes.filter(
            (col(f"{side}_hubs") > 0) | (col(f"{side}_size") > MOST_LISTED)
        )
    hub_lists = (
        flagged_edges.dropna()
        .groupBy(end)
        .agg(sort_array(collect_list("via")).alias("hubs"))
    )
    return materialize(sizes.join(hub_lists, end, "left"))


def _sized(step: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add the endpoint's degree and hub count to each edge, defaulting to zero for unmatched endpoints."""
    join_key, *count_cols = endpoints.drop("hubs").columns
    return lookup_join(step, endpoints.drop("hubs"), join_key, "left").fillna(
        0, count_cols
    )


def _collect_targets(ranking: Ranking, n_hubs: int) -> Column:
    return sort_array(
        collect_list(struct(*kernels.listed_columns(ranking, n_hubs)))
    ).alias("listed")


def _pack_list_column(list_col: Column | str) -> Column:
    return arrow_udf(kernels.pack_lists, "binary")(list_col)


def _join_target_lists(
    enriched_edges: DataFrame,
    first_hop: DataFrame,
    packed_lists: DataFrame,
    n_paths: int,
) -> DataFrame:
    """Join each first-hop edge to its via node's `packed` target list, scaling partitions with the path count."""
    if fits_broadcast(packed_lists) and n_paths <= _PATHS_PER_SENDER:
        return enriched_edges.join(broadcast(packed_lists), "via", "left")
    n_partitions = num_partitions_for_count(
        first_hop.sparkSession, n_paths, _PATHS_PER_SENDER
    )
    hot_keys = HotKeys(first_hop, "via", n_partitions)
    return hot_keys.join(
        hot_keys.scatter(enriched_edges).repartition(
            n_partitions, *hot_keys.salted_keys
        ),
        packed_lists,
        "left",
    )


def _distribute_lists_to_members(target_lists: DataFrame, n_hubs: int) -> DataFrame:
    """Explode each target list into one origin row per member, with the `packed` targets to count for that origin."""
    high_degree_targets = F.filter(
        "listed", lambda target: target["right_size"] > MOST_LISTED
    )
    packed = target_lists.withColumns(
        {
            "whole": _pack_list_column("listed"),
            "large": _pack_list_column(high_degree_targets),
        }
    )
    is_high_degree = col("right_size") > MOST_LISTED
    return packed.select("via", "whole", "large", inline("listed")).select(
        # `via` is only needed to salt high-degree origins. Elsewhere, a constant adds almost nothing to the shuffle.
        when(is_high_degree, col("via")).otherwise(0).alias("via"),
        col("target").alias("origin"),
        col("right_size").alias("left_size"),
        (col("right_hubs") if n_hubs else lit(0).cast("long")).alias("left_hubs"),
        when(is_high_degree, col("large")).otherwise(col("whole")).alias("packed"),
    )


def _generate_candidates(
    edges_with_targets: DataFrame,
    ranking: Ranking,
    n_hubs: int,
    n_paths: int,
    mirrored: bool = False,
) -> DataFrame:
    """Run `kernels.contenders` per partition. High-degree origins are salted, so their partial counts must be summed."""
    salt = pmod(xxhash64("via"), greatest(ceil(col("left_size") / MOST_LISTED), lit(1)))
    kernel = partial(
        kernels.contenders,
        ranking=ranking,
        n_hubs=n_hubs,
        most_vias=MOST_LISTED,
        mirrored=mirrored,
    )
    return (
        edges_with_targets.repartition(
            num_partitions_for_count(
                edges_with_targets.sparkSession, n_paths, PATHS_PER_TASK
            ),
            "origin",
            salt,
        )
        .sortWithinPartitions("origin")
        .mapInArrow(
            kernel, ", ".join(f"{name} bigint" for name in (*PAIR_COLUMNS, "links"))
        )
    )


def _filter_unresolved_origins(
    origins: DataFrame, initial_top_k: DataFrame, ranking: Ranking
) -> DataFrame:
    """Keep origins for which a target sharing all their hubs, and with no other via nodes, could reach the top k."""
    cutoffs = initial_top_k.filter(col("place") == ranking.k).select(
        "origin", "strength"
    )
    hub_count = col("left_hubs")
    max_strength = ranking.strength(hub_count, col("left_size"), hub_count)
    return (
        origins.filter(hub_count >= ranking.min_links)
        .join(cutoffs, "origin", "left")
        .filter(isnull("strength") | (max_strength >= col("strength")))
        .drop("strength")
    )
