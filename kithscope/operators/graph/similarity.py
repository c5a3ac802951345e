"""Jaccard similarity self-join on the sets of accounts that users follow.

With each user's follows sorted from rare to popular, the first account that two similar users share lies within
a short prefix of both lists (prefix filtering; Xiao et al., WWW 2008), the second within a prefix one position
longer, and so on. The first shared account is the blocking key. If a block would produce too many pairs, as with
users who follow only popular accounts, the key is extended to the first two or more shared accounts. Bitmap
signatures prune most candidates, and the rest are verified exactly. There are no false negatives.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    xxhash64,
)

from kithscope.operators.network import distinct_follows
from kithscope.plans.ranking import with_places
from kithscope.plans.shapes import union_all
from kithscope.plans.skew import explode_range, lookup_join
from kithscope.plans.two_step import paths
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# Blocking keys are extended until they yield at most this many pairs per follow, or until that stops helping.
PAIRS_PER_FOLLOW = 4

_SIGNATURE = ("low_bits", "high_bits")

# Tolerance on the filter bounds, so that floating-point error cannot prune a pair exactly at the threshold.
_SLACK = 1e-6


def similar_users(
    follows: DataFrame, threshold: float = 0.5, min_follows: int = 5
) -> DataFrame:
    """Return all pairs of users whose followed accounts have a Jaccard similarity of at least `threshold`."""
    edges, n_follows = materialize_counted(
        distinct_follows(follows).selectExpr("id1 AS id", "id2 AS via")
    )
    users = materialize(
        _compute_sizes_and_signatures(edges).filter(col("size") >= min_follows)
    )
    ranked_follows = _rank_by_rarity(edges)
    keys = build_blocking_keys(
        ranked_follows, users, threshold, PAIRS_PER_FOLLOW * n_follows
    )
    candidates = materialize(_generate_candidate_pairs(keys, threshold))

    smaller_side_follows = paths(
        candidates.withColumnRenamed("id2", "via"),
        edges.toDF("via", "account"),
        "id1",
        "via",
    )
    smaller_side_follows = materialize(
        smaller_side_follows.withColumnRenamed("via", "id2")
    )
    release(users, ranked_follows, keys, candidates)
    overlap = F.count("*")
    return (
        lookup_join(
            smaller_side_follows,
            edges.toDF("id1", "account"),
            ["id1", "account"],
            "left_semi",
        )
        .groupBy(
            least("id1", "id2").alias("a_id"), greatest("id1", "id2").alias("b_id")
        )
        .agg(
            overlap.alias("common_follows"),
            (overlap / (F.max("sizes") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _compute_sizes_and_signatures(edges: DataFrame) -> DataFrame:
    """Compute each user's follow count and a bitmap signature in which every followed account flips one bit."""
    bit_index = f"CAST(pmod(xxhash64(via), {64 * len(_SIGNATURE)}) AS int)"
    signature_words = [
        expr(
            f"bit_xor(if({bit_index} div 64 = {i}, shiftleft(1L, {bit_index} % 64), 0))"
        ).alias(word)
        for i, word in enumerate(_SIGNATURE)
    ]
    return edges.groupBy("id").agg(F.count("*").alias("size"), *signature_words)


def _rank_by_rarity(edges: DataFrame) -> DataFrame:
    """Rank each user's follows rarest first; materialize (id, place, account) for accounts with multiple followers."""
    follower_counts = edges.groupBy("via").agg(F.count("*").alias("followers"))
    edges_with_counts = materialize(lookup_join(edges, follower_counts, "via"))
    with with_places(edges_with_counts, "id", [col("followers"), col("via")]) as ranked:
        ranked_follows = materialize(
            ranked.filter(col("followers") > 1).selectExpr(
                "id", "place", "via AS account"
            )
        )
    release(edges_with_counts)
    return ranked_follows


def _join_pair_count() -> Column:
    """Return an aggregate expression for the number of pairs that a block produces in the self-join."""
    return (count_if("as_smaller").cast("double") * (F.count("*") - 1)).alias(
        "meetings"
    )


def build_blocking_keys(
    ranked_follows: DataFrame, users: DataFrame, threshold: float, pair_budget: float
) -> DataFrame:
    """Return a materialized DataFrame with the columns of `users` and one row per user and blocking key `via`.

    A key is a hash of the accounts that could be the first a user shares with another. The user with fewer
    follows in a pair must share a larger fraction of them, so only some keys are flagged `as_smaller`. Key
    extension stops once the oversized blocks produce at most `pair_budget` pairs.
    """
    min_overlap, min_overlap_as_smaller = (
        ceil(col("size") * fraction - _SLACK)
        for fraction in (threshold, 2 * threshold / (1 + threshold))
    )

    def apply_prefix_filter(df: DataFrame, key_length: int) -> DataFrame:
        max_overlap = col("size") + key_length - col("place")
        n_extensions = least(max_overlap - min_overlap + 1, col("size") - col("place"))
        prefix_columns = (max_overlap >= min_overlap_as_smaller).alias(
            "as_smaller"
        ), n_extensions.alias("choices")
        return (
            df.filter(max_overlap >= min_overlap)
            .select("*", *prefix_columns)
            .drop("account")
        )

    keys = materialize(
        apply_prefix_filter(
            lookup_join(ranked_follows, users, "id").withColumn(
                "via", xxhash64("account")
            ),
            1,
        )
    )
    final_keys, intermediates = [], [keys]
    for key_length in count(1):
        blocks = (
            keys.groupBy("via")
            .agg(_join_pair_count(), F.sum("choices").alias("choices"))
            .filter("meetings > choices")
        )
        oversized, metrics = materialize_with_metrics(
            blocks.selectExpr("via", "meetings AS before"), all=F.sum("before")
        )
        intermediates.append(oversized)
        if (metrics["all"] or 0) <= pair_budget:
            break
        next_positions = explode_range(
            lookup_join(keys, oversized, "via", "left_semi"), "choices", "step"
        )
        next_positions = next_positions.select(
            *users.columns, expr("place + step AS place"), col("via").alias("parent")
        )
        extended = lookup_join(
            next_positions, ranked_follows, ["id", "place"], skew_of=keys
        )
        extended = materialize(
            apply_prefix_filter(
                extended.withColumn("via", xxhash64("parent", "account")),
                key_length + 1,
            )
        )
        # Users with nearly identical follows would match again on every extended key, so keep their current key.
        pair_counts = (
            extended.groupBy("parent", "via")
            .agg(_join_pair_count())
            .groupBy("parent")
            .agg(F.sum("meetings").alias("after"))
        )
        split_blocks = materialize(
            pair_counts.join(oversized.toDF("parent", "before"), "parent").filter(
                "2 * after <= before"
            )
        )
        flagged_keys = lookup_join(
            keys, split_blocks.selectExpr("parent AS via", "after"), "via", "left"
        )
        # Once a block is split, keep its key only for users whose minimum overlap is at most the key length.
        is_unsplit = isnull("after")
        as_smaller = col("as_smaller") & (
            is_unsplit | (min_overlap_as_smaller <= key_length)
        )
        final_keys.append(
            flagged_keys.filter(is_unsplit | (min_overlap <= key_length)).withColumn(
                "as_smaller", as_smaller
            )
        )
        keys = lookup_join(extended, split_blocks, "parent", "left_semi")
        intermediates += [extended, split_blocks]
    result = materialize(
        union_all([*final_keys, keys]).select(*users.columns, "via", "as_smaller")
    )
    release(*intermediates)
    return result


def _generate_candidate_pairs(keys: DataFrame, threshold: float) -> DataFrame:
    """Return (id1, id2, sizes) for pairs that may reach the threshold, where `id2` is the user with fewer follows."""

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "via",
            *[col(name).alias(name + suffix) for name in ("id", "size", *_SIGNATURE)],
        )

    total_size = col("size1") + col("size2")
    hamming_distance = sum(
        bit_count(col(word + "1").bitwiseXOR(col(word + "2"))) for word in _SIGNATURE
    )
    min_symmetric_difference = greatest(hamming_distance, col("size1") - col("size2"))
    return (
        paths(
            select_with_suffix(keys, "1"),
            select_with_suffix(keys.filter("as_smaller"), "2"),
            "id1",
            "via",
        )
        .filter("size2 < size1 OR (size2 = size1 AND id2 < id1)")
        .filter(
            min_symmetric_difference
            <= total_size * (1 - threshold) / (1 + threshold) + _SLACK
        )
        .select("id1", "id2", total_size.alias("sizes"))
        .distinct()
    )
