"""Analysis of mutual and one-way follows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from kithscope.operators.network import (
    symmetrize_edges,
    is_mutual,
    build_undirected_edges,
    with_endpoint_attributes,
)
from kithscope.plans.skew import explode_range
from kithscope.plans.workspace import materialize


def one_way_same_region(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (a_id, a_nick, b_id, b_nick) for each one-way follow record between users in the same region.

    The reverse of a same-region follow is in that region too, so all other follows are filtered out
    before checking reciprocity. Nicknames are joined only to the one-way follows that remain.
    """
    regions = profiles.select("id", "region_code").dropna()
    edges = with_endpoint_attributes(
        follows.select("id1", "id2", "date_of_relation"), regions
    )
    one_way_pairs = build_undirected_edges(
        edges.filter(col("region_code1") == col("region_code2"))
    ).filter(~is_mutual())
    one_way_edges = materialize(
        symmetrize_edges(one_way_pairs.select("id1", "id2", "n1", "n2")).filter(
            col("n1") > 0
        )
    )
    follow_records = explode_range(one_way_edges, "n1", "copy")
    return with_endpoint_attributes(
        follow_records, profiles.select("id", "nick_name")
    ).select(
        col("id1").alias("a_id"),
        col("nick_name1").alias("a_nick"),
        col("id2").alias("b_id"),
        col("nick_name2").alias("b_nick"),
    )


def friendships(follows: DataFrame) -> DataFrame:
    """Return (id1, id2) for each pair of users who follow each other, with the smaller id first."""
    return build_undirected_edges(follows).filter(is_mutual()).select("id1", "id2")


def mutual_follow_pairs(follows: DataFrame) -> DataFrame:
    """Return mutual follow pairs, with the first follower and follow-back delay if both follows have timestamps."""
    time_diff = col("since2") - col("since1")
    return (
        build_undirected_edges(follows)
        .filter(is_mutual())
        .select(
            col("id1").alias("a_id"),
            col("id2").alias("b_id"),
            when(time_diff.isNotNull(), greatest("since1", "since2")).alias(
                "mutual_since"
            ),
            F.abs(time_diff).alias("wait_ticks"),
            when(time_diff > 0, col("id1"))
            .when(time_diff < 0, col("id2"))
            .alias("first_follower"),
        )
    )


def region_follow_matrix(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct follows by source and target region, with the share that is one-way."""
    regions = profiles.select("id", "region_code").dropna()
    edges = with_endpoint_attributes(
        build_undirected_edges(follows).select("id1", "id2", "n1", "n2"),
        regions,
        skew_of=follows,
    )
    return (
        symmetrize_edges(edges.drop("id1", "id2"))
        .filter(col("n1") > 0)
        .groupBy(
            col("region_code1").alias("from_region"),
            col("region_code2").alias("to_region"),
        )
        .agg(count("*").alias("n_follows"), count_if(~is_mutual()).alias("one_way"))
        .withColumn("one_way_share", col("one_way") / col("n_follows"))
    )
