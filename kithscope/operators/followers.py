"""Follower counts and users with above-average follower counts.

Unless otherwise noted, every row counts as a follow, including duplicates and self-follows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, struct, try_divide

from kithscope.functions.ticks import day_index
from kithscope.operators.network import (
    distinct_follows,
    distinct_visits,
    count_rows_per_id,
    with_profile_labels,
    with_row_count,
)
from kithscope.plans.ranking import with_running_totals
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize


def followers_per_id(follows: DataFrame) -> DataFrame:
    """Return (id, followers) for every followed id, with or without a profile."""
    return count_rows_per_id(follows, "id2", "followers")


def followers_per_profile(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a `followers` count to each profile, defaulting to zero."""
    return with_row_count(profiles, follows, "id2", "followers")


def follows_made_per_profile(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a `follows_made` count to each profile, defaulting to zero."""
    return with_row_count(profiles, follows, "id1", "follows_made")


def followers_for_all_ids(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (id, nick_name, followers) for all profiles and followed ids. Ids without a profile are named 'N/A'."""
    labelled = with_profile_labels(
        followers_per_id(follows), profiles, "nick_name", how="full"
    )
    return labelled.fillna(0, ["followers"]).select("id", "nick_name", "followers")


def exceeds_mean_of(counts: DataFrame) -> Column:
    """Return a predicate that is true when `followers` is strictly above its mean in `counts`."""
    return F.col("followers") > counts.agg(avg("followers")).scalar()


def filter_above_average(counts: DataFrame) -> DataFrame:
    """Keep rows with above-average `followers`. `counts` is scanned twice, so materialize it first."""
    return counts.filter(exceeds_mean_of(counts))


def popular_among_profiles(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (id, nick_name, followers) for profiles above the mean follower count. The mean includes zeros."""
    return filter_above_average(
        materialize(followers_per_profile(follows, profiles.select("id", "nick_name")))
    )


def popular_within_region(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles whose follower count exceeds the mean for their region."""
    profiles_with_region = profiles.select("id", "nick_name", "region_code").dropna(
        subset="region_code"
    )
    counts = materialize(followers_per_profile(follows, profiles_with_region))
    region_means = counts.groupBy("region_code").agg(
        avg("followers").alias("region_mean")
    )
    return (
        lookup_join(counts, region_means, "region_code")
        .filter(F.col("followers") > F.col("region_mean"))
        .select("id", "nick_name", "region_code", "followers", "region_mean")
    )


def follower_distribution(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a histogram of follower counts, with the share of profiles and follows at or above each count."""
    counts = followers_per_profile(follows, profiles)
    histogram = counts.groupBy("followers").agg(count("*").alias("n_profiles"))
    measures = {
        "profiles": F.col("n_profiles"),
        "follows": F.col("followers") * F.col("n_profiles"),
    }
    running_totals = with_running_totals(histogram, [desc("followers")], **measures)
    grand_totals = running_totals.agg(
        struct(*[F.sum(col).alias(name) for name, col in measures.items()])
    ).scalar()
    return running_totals.withColumn("whole", grand_totals).select(
        "followers",
        "n_profiles",
        (F.col("profiles") / F.col("whole.profiles")).alias("profile_share_at_least"),
        try_divide("follows", "whole.follows").alias("follow_share_at_least"),
    )


def follower_growth(follows: DataFrame) -> DataFrame:
    """Return each user's new and cumulative followers per day. Duplicate follows count once, on the earliest date."""
    daily_counts = (
        distinct_follows(follows.dropna(subset="date_of_relation"))
        .groupBy(F.col("id2").alias("id"), day_index("since").alias("day_no"))
        .agg(count("*").alias("new_followers"))
    )
    cumulative_window = Window.partitionBy("id").orderBy("day_no")
    return daily_counts.withColumn(
        "total_followers", F.sum("new_followers").over(cumulative_window)
    )


def follows_never_visited(follows: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the distinct follows where the follower has no activity on the followed user's page."""
    visited = distinct_visits(activity).toDF("id1", "id2")
    unvisited = distinct_follows(follows).join(visited, ["id1", "id2"], "left_anti")
    return unvisited.withColumnRenamed("since", "followed_since")
