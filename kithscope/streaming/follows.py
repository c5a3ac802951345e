"""Streaming jobs over the follow graph. Sources, targets and restarts work as in `kithscope.streaming.activity`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithscope import schemas
from kithscope.operators.followers import exceeds_mean_of, followers_per_id
from kithscope.operators.network import (
    symmetrize_edges,
    is_mutual,
    build_undirected_edges,
    with_endpoint_attributes,
)
from kithscope.plans.skew import prefilter_for_join
from kithscope.plans.workspace import materialized
from kithscope.sources.inputs import read_profiles
from kithscope.sources.tables import DELETED_COLUMN, KeyedTable
from kithscope.streaming.runner import FileStream, Pace


def follower_counts(
    spark: SparkSession, follows: str, target: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the follower count per ID and flag counts above the mean.

    Any new follow changes the mean, so the flag is computed at read time to keep it from going stale.
    """
    source = FileStream(spark, follows, schemas.FOLLOWS, target, pace)
    counts_stream = followers_per_id(source.rows)
    table = KeyedTable(
        spark, f"{target}/follower_counts", counts_stream.schema, key=["id"]
    )
    source.run(
        counts_stream,
        "update",
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
    )
    counts = table.read()
    return counts.withColumn("is_popular", exceeds_mean_of(counts))


def one_way_same_region(
    spark: SparkSession,
    follows: str,
    profiles: str,
    target: str,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the one-way follows between users in the same region, permanently deleting each once it becomes mutual."""
    source = FileStream(spark, follows, schemas.FOLLOWS, target, pace)
    schema = "a_id bigint, b_id bigint, region_code int, followed_since bigint"
    one_way_follows = KeyedTable(
        spark, f"{target}/one_way", schema, key=["a_id", "b_id"]
    )
    regions = read_profiles(spark, profiles).select("id", "region_code").dropna()
    column_mapping = {
        "id1": "a_id",
        "id2": "b_id",
        "region_code1": "region_code",
        "since1": "followed_since",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updated_edges:
            user_ids = updated_edges.selectExpr("id1 AS id").union(
                updated_edges.select("id2")
            )
            with materialized(
                prefilter_for_join(regions, user_ids, "id")
            ) as user_regions:
                same_region_edges = with_endpoint_attributes(
                    updated_edges, user_regions
                ).filter(col("region_code1") == col("region_code2"))
                changes = (
                    symmetrize_edges(same_region_edges)
                    .filter(col("n1") > 0)
                    .withColumn(DELETED_COLUMN, is_mutual())
                )
                one_way_follows.upsert(
                    batch_id, changes.withColumnsRenamed(column_mapping)
                )

    source.run(build_undirected_edges(source.rows), "update", process_batch)
    return one_way_follows.read()
