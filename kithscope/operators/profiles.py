"""Summary reports that combine profiles, follows and activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from kithscope.operators.followers import (
    exceeds_mean_of,
    followers_per_profile,
    follows_made_per_profile,
)
from kithscope.operators.pages import page_access_stats
from kithscope.operators.staleness import CUTOFF, get_active_ids
from kithscope.plans.shapes import union_all, zero_if_null
from kithscope.plans.workspace import materialize

_BREAKDOWN_DIMENSIONS = ("region_code", "hobby", "job_title")


def profile_scorecard(
    profiles: DataFrame, follows: DataFrame, activity: DataFrame, cutoff: int = CUTOFF
) -> DataFrame:
    """Return one row of metrics per profile. Each metric is aggregated by id before it is joined."""
    user_stats = activity.groupBy(col("by_who").alias("id")).agg(
        count("*").alias("actions"),
        count_distinct("what_page").alias("pages_visited"),
        F.max("action_time").alias("last_action_time"),
    )
    page_stats = page_access_stats(activity).toDF("id", "visits", "visitors")
    follower_counts = materialize(
        followers_per_profile(follows, profiles.select("id", "nick_name"))
    )
    return (
        follows_made_per_profile(follows, follower_counts)
        .join(user_stats, "id", "left")
        .join(page_stats, "id", "left")
        .select(
            "id",
            "nick_name",
            "followers",
            "follows_made",
            *zero_if_null("actions", "pages_visited"),
            "last_action_time",
            *zero_if_null("visits", "visitors"),
            exceeds_mean_of(follower_counts).alias("is_popular"),
            coalesce(col("last_action_time") < cutoff, lit(True)).alias("is_outdated"),
        )
    )


def profile_breakdown(
    profiles: DataFrame, activity: DataFrame, cutoff: int = CUTOFF
) -> DataFrame:
    """Count total and outdated profiles by region, hobby and job title, including all subtotals.

    Counts are pre-aggregated at the finest grain, so the cube expands aggregates rather than individual profiles.
    """
    base_counts = (
        profiles.join(get_active_ids(activity, cutoff), "id", "left")
        .groupBy(*_BREAKDOWN_DIMENSIONS)
        .agg(
            count("*").alias("n"), count_if(col("is_active").isNull()).alias("outdated")
        )
    )
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in _BREAKDOWN_DIMENSIONS]
    )
    return (
        base_counts.cube(*_BREAKDOWN_DIMENSIONS)
        .agg(
            when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"),
            F.sum("n").alias("n_profiles"),
            F.sum("outdated").alias("n_outdated"),
        )
        .select("grouped_by", *_BREAKDOWN_DIMENSIONS, "n_profiles", "n_outdated")
    )


def audit_id_columns(
    profiles: DataFrame, follows: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count nulls, unknown ids and unreferenced profiles for each foreign key in follows and activity.

    Each table is scanned once, and a single aggregation by id covers all four columns.
    """
    id_columns = ["id1", "id2", "by_who", "what_page"]
    id_occurrences = union_all(
        [
            follows.unpivot([], id_columns[:2], "column", "id"),
            activity.unpivot([], id_columns[2:], "column", "id"),
            profiles.select("id"),
        ]
    )
    id_counts = id_occurrences.groupBy("id").agg(
        bool_or(col("column").isNull()).alias("known"),
        *[count_if(col("column") == name).alias(name) for name in id_columns],
    )
    is_null = col("id").isNull()
    is_unknown = ~is_null & ~col("known")

    def audit_column(name: str):
        def count_rows_where(condition):
            return coalesce(F.sum(when(condition, col(name))), lit(0))

        return struct(
            lit(name).alias("column_name"),
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(is_null).alias("null_rows"),
            count_rows_where(is_unknown).alias("unknown_rows"),
            count_if(is_unknown & (col(name) > 0)).alias("unknown_ids"),
            count_if(col("known") & (col(name) == 0)).alias("unused_profiles"),
        )

    return id_counts.agg(
        array(*map(audit_column, id_columns)).alias("findings")
    ).select(inline("findings"))
