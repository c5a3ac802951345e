"""Page visit rankings, visitor statistics and engagement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    size,
    try_subtract,
    when,
)

from kithscope.functions.text import split_fields, trim_padding
from kithscope.functions.ticks import day_index
from kithscope.operators.network import (
    distinct_follows,
    is_view,
    count_rows_per_id,
    with_profile_labels,
)
from kithscope.plans.ranking import get_top_k_per_group, get_top_k
from kithscope.plans.shapes import with_columns_computed_once
from kithscope.plans.sizing import num_partitions_for_rows
from kithscope.plans.skew import HotKeys, lookup_join, prefilter_for_join
from kithscope.plans.workspace import materialize
from kithscope.schemas import ACTIVITY_HEADER, PROFILE_HEADER

TOP_PAGES = 10
MAX_TOP_PAGES = 100_000

# Attribution window: the maximum number of ticks between a view and its follow-up action.
FOLLOW_UP_TICKS = 5


def count_page_visits(activity: DataFrame) -> DataFrame:
    """Return (id, visits) for each visited page. Every activity row counts as a visit, including duplicates."""
    return count_rows_per_id(activity, "what_page", "visits")


def page_candidates(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (id, nick_name, job_title, visits) for each page that has a profile or a visit."""
    labelled = with_profile_labels(
        count_page_visits(activity), profiles, "nick_name", "job_title", how="full"
    )
    return labelled.fillna(0, ["visits"]).select(
        "id", "nick_name", "job_title", "visits"
    )


def rank_by_visits(pages: DataFrame, k: int = TOP_PAGES) -> DataFrame:
    """Return the top `k` rows by `visits`, with their rank in `place`. Ties are broken by ascending `id`."""
    if not 0 <= k <= MAX_TOP_PAGES:
        raise ValueError(f"a top list holds 0 to {MAX_TOP_PAGES} pages, not {k}")
    return get_top_k(pages, k, by="visits", tie="id")


def _filter_to_top_pages(df: DataFrame, top_pages: DataFrame) -> DataFrame:
    """Filter a large table to the ids in a `rank_by_visits` result, using a broadcast join to avoid a shuffle."""
    return df.join(broadcast(top_pages.select("id")), "id", "left_semi")


def top_pages_labelled(
    visits: DataFrame, profiles: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the top `k` pages from `count_page_visits` with profile labels, or 'N/A' if there is no profile."""
    top_pages = rank_by_visits(visits, k)
    labelled = with_profile_labels(
        top_pages, _filter_to_top_pages(profiles, top_pages), "nick_name", "job_title"
    )
    return labelled.select("place", "id", "nick_name", "job_title", "visits")


def top_pages_with_profiles(
    activity: DataFrame, profiles: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the profiles of the `k` most visited pages. Pages without a profile are dropped, not replaced.

    Rows with a null page are ranked as a single group.
    """
    visits = activity.groupBy(col("what_page").alias("id")).agg(
        count("*").alias("visits")
    )
    return _filter_to_top_pages(profiles, rank_by_visits(visits, k)).select(
        "id", "nick_name", "job_title"
    )


def top_pages_excluding(
    activity: DataFrame, profiles: DataFrame, excluded: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the `k` most visited pages, ignoring visits by the users in `excluded`.

    The users in `excluded` must be distinct. Their visits are reported separately as `excluded_visits`.
    """
    exclusion_flags = excluded.select("by_who", lit(True).alias("is_excluded"))
    visits = activity.select("by_who", col("what_page").alias("id")).dropna(subset="id")
    counts = (
        lookup_join(visits, exclusion_flags, "by_who", "left")
        .groupBy("id")
        .agg(
            count_if(isnull("is_excluded")).alias("visits"),
            count("is_excluded").alias("excluded_visits"),
        )
    )
    top_pages = materialize(rank_by_visits(counts.filter(col("visits") > 0), k))
    labelled = with_profile_labels(
        top_pages, _filter_to_top_pages(profiles, top_pages), "nick_name"
    )
    return labelled.select("place", "id", "nick_name", "visits", "excluded_visits")


def count_page_visits_from_text(activity_lines: DataFrame) -> DataFrame:
    """Count page visits in raw lines with exactly five fields, skipping headers. Page ids remain strings."""
    page = get("fields", 2)
    lines = with_columns_computed_once(activity_lines, fields=split_fields("raw_line"))
    visits = lines.filter((size("fields") == 5) & (page != ACTIVITY_HEADER))
    return count_page_visits(visits.select(trim_padding(page).alias("what_page")))


def top_pages_in_text(
    visits: DataFrame, profile_lines: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the top `k` pages from `count_page_visits_from_text`, labelled from the last profile line per id."""
    lines = with_columns_computed_once(profile_lines, fields=split_fields("raw_line"))
    profile_versions = lines.filter(
        (size("fields") >= 3) & (get("fields", 0) != PROFILE_HEADER)
    ).select(
        "line_id",
        *[
            trim_padding(get("fields", i)).alias(name)
            for i, name in enumerate(["id", "nick_name", "job_title"])
        ],
    )
    top_pages = rank_by_visits(visits, k)
    latest_profiles = (
        _filter_to_top_pages(profile_versions, top_pages)
        .groupBy("id")
        .agg(
            *[
                max_by(name, "line_id").alias(name)
                for name in ("nick_name", "job_title")
            ]
        )
    )
    labelled = with_profile_labels(top_pages, latest_profiles, "nick_name", "job_title")
    return labelled.select(
        "place", col("id").alias("page_id"), "nick_name", "job_title", "visits"
    )


def top_pages_per_region(
    activity: DataFrame, profiles: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the `k` most visited pages per visitor region, with the page owners' nicknames."""
    regions = profiles.select(col("id").alias("by_who"), "region_code").dropna()
    visits = (
        lookup_join(
            activity.select("by_who", col("what_page").alias("id")).dropna(),
            regions,
            "by_who",
        )
        .groupBy("region_code", "id")
        .agg(count("*").alias("visits"))
    )
    top_pages = materialize(
        get_top_k_per_group(visits, "region_code", k, desc("visits"), "id")
    )
    return with_profile_labels(
        top_pages, prefilter_for_join(profiles, top_pages, "id"), "nick_name"
    ).select(
        "region_code", "place", col("id").alias("what_page"), "nick_name", "visits"
    )


def trending_pages(activity: DataFrame, k: int = TOP_PAGES) -> DataFrame:
    """Return each day's top `k` pages by day-over-day increase in distinct visitors."""
    daily_visitors = (
        activity.select("what_page", day_index("action_time").alias("day_no"), "by_who")
        .dropna()
        .groupBy("what_page", "day_no")
        .agg(count_distinct("by_who").alias("visitors"))
    )
    page_window = Window.partitionBy("what_page").orderBy("day_no")
    has_previous_day = lag("day_no").over(page_window) == col("day_no") - 1
    previous_visitors = when(
        has_previous_day, lag("visitors").over(page_window)
    ).otherwise(0)
    growing_pages = (
        daily_visitors.withColumn("previous_visitors", previous_visitors)
        .withColumn("gain", col("visitors") - col("previous_visitors"))
        .filter(col("gain") > 0)
    )
    return get_top_k_per_group(
        growing_pages, "day_no", k, desc("gain"), "what_page"
    ).select("day_no", "place", "what_page", "visitors", "previous_visitors", "gain")


def page_access_stats(activity: DataFrame) -> DataFrame:
    """Count total actions and distinct users per page, including the null page."""
    return activity.groupBy("what_page").agg(
        count("*").alias("total_actions"),
        count_distinct("by_who").alias("distinct_users"),
    )


def page_visits_by_followers(activity: DataFrame, follows: DataFrame) -> DataFrame:
    """Count each page's visits by visitor type: owner, existing follower, later follower or non-follower."""
    actions = activity.select(
        "action_id", "by_who", "what_page", "action_time"
    ).dropna()
    page_follows = distinct_follows(follows).toDF("by_who", "what_page", "since")
    is_owner = col("by_who") == col("what_page")
    return (
        lookup_join(
            actions.distinct(),
            page_follows,
            ["by_who", "what_page"],
            "left",
            skew_of=actions,
        )
        .groupBy("what_page")
        .agg(
            count("*").alias("visits"),
            count_if(is_owner).alias("by_owner"),
            count_if(col("since") <= col("action_time")).alias("by_followers"),
            count_if(col("since") > col("action_time")).alias("by_later_followers"),
            count_if(~is_owner & col("since").isNull()).alias("by_strangers"),
        )
    )


def drop_incomplete_actions(activity: DataFrame) -> DataFrame:
    """Return (action_id, by_who, what_page, action_time, is_view) for activity rows with no nulls."""
    columns = ["action_id", "by_who", "what_page", "action_time"]
    return activity.dropna().select(*columns, is_view().alias("is_view"))


def view_follow_up_rate(
    activity: DataFrame, window_ticks: int = FOLLOW_UP_TICKS
) -> DataFrame:
    """Compute each page's share of views that have a follow-up within `window_ticks`.

    A follow-up is a non-view action by the same user on the same page. Each is exploded over its lookback
    window and aggregated with views by tick. This avoids a many-to-many join, even under heavy bot traffic.

    Actions are repartitioned once by (user, page), with a partition count based on the row count, and
    aggregated within those partitions. Hot keys are instead distributed by action and then by tick.
    """
    actions = drop_incomplete_actions(activity)
    keys = ["by_who", "what_page"]
    num_partitions = num_partitions_for_rows(activity)
    hot_keys = HotKeys(activity.select(keys), keys, num_partitions)
    ticks = _mark_follow_up_ticks(
        actions.filter(~hot_keys.matches).repartition(num_partitions, *keys),
        window_ticks,
    )
    if hot_keys.found:
        ticks = ticks.unionByName(
            _mark_follow_up_ticks(actions.filter(hot_keys.matches), window_ticks)
        )
    return (
        ticks.filter(col("views") > 0)
        .groupBy("what_page")
        .agg(
            F.sum("views").alias("n_views"),
            F.sum(when(col("marked"), col("views")).otherwise(0)).alias(
                "engaged_views"
            ),
        )
        .withColumn("engaged_share", col("engaged_views") / col("n_views"))
    )


def _mark_follow_up_ticks(actions: DataFrame, window_ticks: int) -> DataFrame:
    """Count `views` per user, page and tick, and set `marked` if a follow-up occurs within `window_ticks`."""
    lookback = when(col("is_view"), 0).otherwise(window_ticks)
    return (
        actions.distinct()
        .withColumn("back", explode(sequence(lit(0), lookback)))
        .groupBy(
            "by_who", "what_page", try_subtract("action_time", "back").alias("tick")
        )
        .agg(
            count_if("is_view").alias("views"), bool_or(~col("is_view")).alias("marked")
        )
    )
