"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from kithscope.functions.ticks import day_index
from kithscope.operators.network import (
    distinct_follows,
    last_action_times,
    latest_action_time,
)
from kithscope.plans.frequent import find_frequent_values
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize

# HyperLogLog with 2**13 registers: about 1.1% standard error and at most 8 KiB; small sets take far less.
PRECISION = 13

IDLE_PERCENTILES = (10, 25, 50, 75, 90, 99)
_QUANTILE_ACCURACY = 10_000


def build_daily_audience_sketches(activity: DataFrame) -> DataFrame:
    """Return (what_page, day_no, visitors) with a HyperLogLog sketch of distinct visitors per page and day."""
    return (
        activity.select("what_page", day_index("action_time").alias("day_no"), "by_who")
        .dropna()
        .groupBy("what_page", "day_no")
        .agg(hll_sketch_agg("by_who", PRECISION).alias("visitors"))
    )


def estimate_page_audience(sketches: DataFrame) -> DataFrame:
    """Merge the given daily sketches into an active day count and a distinct visitor estimate per page."""
    return sketches.groupBy("what_page").agg(
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors_estimate"),
    )


def find_heavy_hitter_pages(activity: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all pages with at least `share` of total visits, and none with less than half that share."""
    heavy_hitters = find_frequent_values(
        activity, col("what_page"), min_share=0.75 * share
    )
    return heavy_hitters.toDF("what_page", "visits_estimate", "total_visits")


def idle_time_quantiles(
    activity: DataFrame,
    profiles: DataFrame,
    percentiles: Sequence[int] = IDLE_PERCENTILES,
) -> DataFrame:
    """Estimate per-region percentiles of the time between a user's last action and the latest one in the log."""
    idle_times = (
        profiles.join(last_action_times(activity), "id")
        .dropna(subset=["region_code", "last_time"])
        .select(
            "region_code",
            (latest_action_time(activity) - col("last_time")).alias("idle"),
        )
    )
    region_stats = idle_times.groupBy("region_code").agg(
        count("*").alias("n_users"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx(
            "idle", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        ).alias("idle_ticks"),
    )
    return region_stats.select(
        "region_code", "n_users", inline(arrays_zip("pct", "idle_ticks"))
    ).select("region_code", "pct", "n_users", "idle_ticks")


def estimate_two_hop_reach(follows: DataFrame) -> DataFrame:
    """Return the follower count and estimated two-hop reach for each followed id.

    Reach is the distinct count of the user, their followers and their followers' followers. Each edge is
    joined to one sketch of the follower's own followers, which avoids enumerating two-hop paths.
    """
    edges = materialize(distinct_follows(follows).drop("since"))
    one_hop = materialize(
        edges.withColumn("member", explode(array("id1", "id2")))
        .groupBy(col("id2").alias("id"))
        .agg(
            count_if(col("member") != col("id2")).alias("followers"),
            hll_sketch_agg("member", PRECISION).alias("audience"),
        )
    )
    two_hop = lookup_join(
        edges, one_hop.select(col("id").alias("id1"), "audience"), "id1"
    )
    return (
        one_hop.unionByName(
            two_hop.select(col("id2").alias("id"), "audience"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.sum("followers").alias("followers"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("reach_estimate"),
        )
    )
