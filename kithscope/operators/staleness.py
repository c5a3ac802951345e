"""Detection of inactive (outdated) users and their impact on the follow graph."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    try_subtract,
)

from kithscope.operators.network import (
    distinct_follows,
    last_action_times,
    latest_action_time,
    with_endpoint_attributes,
    with_profile_labels,
    with_row_count,
)
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize

# A user is outdated after 90 days of inactivity. The log does not specify whether ticks are hours or seconds.
NINETY_DAYS_IN_HOURS = 90 * 24
NINETY_DAYS_IN_SECONDS = 90 * 24 * 60 * 60
WINDOWS = (NINETY_DAYS_IN_SECONDS, NINETY_DAYS_IN_HOURS)

# The default cutoff is relative to the nominal end time of the log.
CUTOFF = 1_000_000 - NINETY_DAYS_IN_HOURS


def get_active_ids(activity: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Return (id, is_active) for users active at or after `cutoff`. The time filter is pushed down to the scan."""
    recent = activity.filter(col("action_time") >= cutoff)
    return (
        recent.select(col("by_who").alias("id"))
        .dropna()
        .distinct()
        .withColumn("is_active", lit(True))
    )


def find_outdated_by_cutoff(
    activity: DataFrame, profiles: DataFrame, cutoff: int = CUTOFF
) -> DataFrame:
    """Return (id, nick_name) for users in `profiles` or `activity` whose last action is before `cutoff`.

    A user with no timestamped action is treated as last active at time 0.
    """
    users = with_profile_labels(
        last_action_times(activity), profiles, "nick_name", how="full"
    )
    return users.filter(coalesce("last_time", lit(0)) < cutoff).select(
        "id", "nick_name"
    )


def find_outdated_by_window(
    activity: DataFrame, profiles: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return (window_ticks, id, nick_name) for profiles inactive in a window ending at the log's latest action."""
    window_lengths = lit(sorted(set(windows))).cast("array<bigint>")
    is_outdated = col("last_time") < try_subtract(
        latest_action_time(activity), "window_ticks"
    )
    return (
        profiles.join(last_action_times(activity), "id", "left")
        .withColumn("window_ticks", explode(window_lengths))
        .filter(col("last_time").isNull() | is_outdated)
        .select("window_ticks", "id", "nick_name")
    )


def outdated_follower_share(
    follows: DataFrame, activity: DataFrame, cutoff: int = CUTOFF
) -> DataFrame:
    """Return each followed id's count and share of distinct outdated followers, and whether it is itself outdated."""
    active_ids = materialize(get_active_ids(activity, cutoff))
    is_outdated = col("is_active").isNull()
    edges = distinct_follows(follows).drop("since")
    counts = (
        lookup_join(
            edges,
            active_ids.withColumnRenamed("id", "id1"),
            "id1",
            "left",
            skew_of=follows,
        )
        .groupBy(col("id2").alias("id"))
        .agg(
            count("*").alias("followers"),
            count_if(is_outdated).alias("outdated_followers"),
        )
        .withColumn("outdated_share", col("outdated_followers") / col("followers"))
    )
    return (
        counts.join(active_ids, "id", "left")
        .withColumn("is_outdated", is_outdated)
        .drop("is_active")
    )


class PurgedNetwork(NamedTuple):
    live_profiles: DataFrame
    live_follows: DataFrame
    archived_profiles: DataFrame
    archived_follows: DataFrame


def mark_live(
    profiles: DataFrame, follows: DataFrame, activity: DataFrame, cutoff: int = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Add an `is_live` flag to profiles and follows. A follow is live only if both endpoints are active profiles."""
    live_ids = materialize(
        get_active_ids(activity, cutoff).join(profiles, "id", "left_semi")
    )
    both_active = isnotnull("is_active1") & isnotnull("is_active2")
    return (
        profiles.join(live_ids, "id", "left").select(
            *profiles.columns, isnotnull("is_active").alias("is_live")
        ),
        with_endpoint_attributes(follows, live_ids, "left").select(
            *follows.columns, both_active.alias("is_live")
        ),
    )


def describe_live_network(network: PurgedNetwork) -> DataFrame:
    """Count live followers, live outgoing follows and followers lost to archiving for each live profile."""
    profile_stats = network.live_profiles.select("id", "nick_name")
    profile_stats = with_row_count(
        profile_stats, network.live_follows, "id2", "followers"
    )
    profile_stats = with_row_count(
        profile_stats, network.live_follows, "id1", "follows_made"
    )
    return with_row_count(
        profile_stats, network.archived_follows, "id2", "followers_lost"
    )
