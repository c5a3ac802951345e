"""Count links through hubs: via nodes with so many targets that joining on them would take quadratic time.

Origins and targets have a sorted `hubs` list. Origins with the same list are deduplicated into one search, and
among targets with the same list only the first few can reach the top k. The remaining pairs are compared using
blocked matrix multiplication, and a search scans only blocks it shares a hub with. Any number of hubs is supported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    md5,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    unhex,
)

from kithscope.operators.graph import kernels
from kithscope.operators.graph.kernels import Ranking
from kithscope.plans.ranking import with_places
from kithscope.plans.shapes import run_concurrently, union_all
from kithscope.plans.skew import in_lanes, lookup_join
from kithscope.plans.two_step import paths
from kithscope.plans.workspace import materialize, release

# Approximate number of searches, and maximum number of targets, compared per task.
BLOCK_ROWS = 2048

_PAIR = ["origin", "target"]
_FIRST_TIER = 3


def count_shared_hubs(
    pairs: DataFrame, origins: DataFrame, targets: DataFrame, n_hubs: int
) -> DataFrame:
    """Add each pair's shared hub count to its `links`. `pairs` must be materialized.

    If the hub counts alone do not determine the overlap, the shorter hub list is semi-joined against the longer one.
    """
    left_hubs = col("left_hubs")
    right_hubs = col("right_hubs")
    min_shared = greatest(left_hubs + right_hubs - n_hubs, lit(0))
    unresolved = pairs.filter(least(left_hubs, right_hubs) > min_shared)

    def match_hubs(
        has_fewer_hubs: Column, probe: DataFrame, lookup: DataFrame
    ) -> DataFrame:
        probe_key = probe.columns[0]
        lookup_key = lookup.columns[0]
        hub = explode("hubs").alias("hub")
        with_hubs = lookup_join(
            unresolved.filter(has_fewer_hubs).select(_PAIR),
            probe.select(probe_key, "hubs"),
            probe_key,
        )
        return lookup_join(
            with_hubs.select(*_PAIR, hub),
            lookup.select(lookup_key, hub),
            [lookup_key, "hub"],
            "left_semi",
        )

    shared_hubs = union_all(
        [
            match_hubs(left_hubs <= right_hubs, origins, targets),
            match_hubs(left_hubs > right_hubs, targets, origins),
        ]
    )
    with_counts = pairs.join(shared_hubs.groupBy(_PAIR).count(), _PAIR, "left")
    return with_counts.withColumn(
        "links", col("links") + coalesce("count", min_shared)
    ).drop("count")


def top_targets_via_hubs(
    origins: DataFrame, targets: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return a materialized (origin, left_size, target, right_size, links) table, counting only links through hubs.

    Each origin gets its top `k` targets, plus enough extra to replace any that the ranking may exclude.
    """
    keyed_origins, blocks = run_concurrently(
        origins.sparkSession,
        lambda: _with_search_keys(origins, ranking),
        lambda: _assign_blocks(targets, ranking),
    )
    search_block_pairs = materialize(
        _match_searches_to_blocks(keyed_origins, blocks, ranking)
    )

    def search_block(search_batch, block):
        return kernels.search_block(search_batch, block, ranking)

    with in_lanes(search_block_pairs, blocks, "block", BLOCK_ROWS) as cogrouped:
        candidates = cogrouped.applyInArrow(
            search_block,
            "target bigint, right_size bigint, search binary, links bigint",
        )
        searches = keyed_origins.select("search", "left_size", "depth").dropDuplicates(
            ["search"]
        )
        strength = ranking.strength(col("links"), col("left_size"), col("right_size"))
        rank = row_number().over(
            Window.partitionBy("search").orderBy(desc(strength), "target")
        )
        top_targets = (
            candidates.join(searches, "search")
            .withColumn("place", rank)
            .filter("place <= depth")
        )
        top_targets = materialize(top_targets.select(candidates.columns))
    result = materialize(
        lookup_join(
            keyed_origins.select("origin", "left_size", "search"), top_targets, "search"
        ).drop("search")
    )
    release(keyed_origins, blocks, search_block_pairs, top_targets)
    return result


def _tier(count: Column) -> Column:
    """Return the smallest n >= `_FIRST_TIER` such that 2**n >= `count`."""
    return greatest(length(F.bin(count - 1)), lit(_FIRST_TIER))


def _with_search_keys(origins: DataFrame, ranking: Ranking) -> DataFrame:
    """Add a `search` key to each origin: a 128-bit hash of the fields that determine its top targets."""
    max_excluded = col("left_size") + 1 if ranking.only_indirect else lit(1)
    key_fields = struct("hubs", "tier", *(["left_size"] if ranking.jaccard else []))
    tiered = origins.withColumn("tier", _tier(max_excluded + ranking.k))
    return materialize(
        tiered.withColumns(
            {
                "search": unhex(md5(to_json(key_fields))),
                "depth": expr("shiftleft(1L, tier)"),
            }
        )
    )


def _assign_blocks(targets: DataFrame, ranking: Ranking) -> DataFrame:
    """Partition the targets into blocks.

    Targets that rank low among those with the same hub list go into a tier that only deep searches scan.
    """
    sort_cols = (
        [col("right_size"), col("target")] if ranking.jaccard else [col("target")]
    )
    with with_places(
        targets.filter(col("right_hubs") >= ranking.min_links), "hubs", sort_cols
    ) as ranked:
        block_key = struct(
            _tier(col("place")).alias("tier"),
            expr(f"position DIV {BLOCK_ROWS}").alias("number"),
        )
        return materialize(
            ranked.select(block_key.alias("block"), "target", "right_size", "hubs")
        )


def _match_searches_to_blocks(
    keyed_origins: DataFrame, blocks: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return one row per (search, block) pair that shares at least `min_links` hubs, with the shared hubs."""
    hub = explode("hubs").alias("hub")
    search_cols = ["search", "left_size", "depth"]
    searches = keyed_origins.groupBy("search", "depth", "tier", "hubs").agg(
        F.min("left_size").alias("left_size")
    )
    search_tiers = searches.withColumn(
        "tier", explode(sequence(lit(_FIRST_TIER), "tier"))
    )
    search_hubs = search_tiers.select("*", hub).select(
        *search_cols, struct("tier", "hub").alias("via")
    )
    block_hubs = (
        blocks.select("block", hub)
        .distinct()
        .select("block", struct("block.tier", "hub").alias("via"))
    )
    shared_hubs = (
        paths(search_hubs, block_hubs, "search")
        .groupBy(*search_cols, "block")
        .agg(collect_list("via.hub").alias("hubs"))
    )
    return shared_hubs.filter(size("hubs") >= ranking.min_links)
