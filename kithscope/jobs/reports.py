"""Standard reports. Inputs are tables or headerless comma-separated files; outputs are text.

There are two types. Tab-separated reports are intended for scheduled runs: they reject or skip
malformed lines and overwrite previous output. Comma-separated reports are intended for ad hoc extracts:
they read unparseable values as null and fail if the output directory exists.

Each job returns its result as a DataFrame. Results are materialised before previous output is overwritten,
so a run that fails on its input leaves the previous report in place.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithscope.operators import (
    engagement,
    followers,
    hobbies,
    pages,
    reciprocity,
    staleness,
)
from kithscope.operators.hobbies import DEFAULT_HOBBY
from kithscope.operators.pages import TOP_PAGES
from kithscope.plans.shapes import run_concurrently
from kithscope.plans.workspace import materialize
from kithscope.sources import files
from kithscope.sources.inputs import (
    fail_if_unparseable,
    fail_if_missing,
    read_activity,
    read_follows,
    read_profiles,
    skip_if_missing,
)
from kithscope.sources.lines import read_raw_lines
from kithscope.sources.sinks import COMMA, TAB, write_text

# Output subdirectories for reports that write both an intermediate and a final result.
INTERMEDIATE_FOLDER = "tmp"
RESULT_FOLDER = "output"


def _write_report(df: DataFrame, output: str) -> DataFrame:
    result = materialize(df)
    write_text(result, output, TAB, replace=True)
    return result


def _write_with_intermediate(
    intermediate: DataFrame, result: DataFrame, output: str
) -> None:
    files.archive_existing(result.sparkSession, output)
    run_concurrently(
        result.sparkSession,
        lambda: write_text(
            intermediate, f"{output}/{INTERMEDIATE_FOLDER}", TAB, replace=False
        ),
        lambda: write_text(result, f"{output}/{RESULT_FOLDER}", TAB, replace=False),
    )


def _write_extract(df: DataFrame, output: str) -> DataFrame:
    files.require_absent(df.sparkSession, output)
    result = materialize(df)
    write_text(result, output, COMMA, replace=False)
    return result


def _sort_by_rank(top_pages: DataFrame) -> DataFrame:
    return top_pages.coalesce(1).sortWithinPartitions("place").drop("place")


def _write_top_list(
    visit_counts: DataFrame, top_pages: DataFrame, intermediate: str, output: str
) -> DataFrame:
    def write_top_pages() -> DataFrame:
        result = materialize(top_pages)
        write_text(_sort_by_rank(result), output, TAB, replace=False)
        return result

    write_visit_counts = partial(
        write_text, visit_counts, intermediate, TAB, replace=False
    )
    return run_concurrently(
        visit_counts.sparkSession, write_top_pages, write_visit_counts
    )[0]


def hobby_frequency(spark: SparkSession, profiles: str, output: str) -> DataFrame:
    """Count profiles per hobby."""
    return _write_report(
        hobbies.hobby_frequency(
            read_profiles(spark, profiles, fail_if_missing("hobby"))
        ),
        output,
    )


def hobby_frequency_extract(
    spark: SparkSession, profiles: str, output: str
) -> DataFrame:
    """Write hobby counts as comma-separated text, using permissive parsing; lines without an id are not counted."""
    return _write_extract(
        hobbies.hobby_frequency(read_profiles(spark, profiles), only_with_id=True),
        output,
    )


def top_pages_labelled(
    spark: SparkSession,
    activity: str,
    profiles: str,
    intermediate: str,
    output: str,
    *,
    k: int = TOP_PAGES,
) -> DataFrame:
    """List the most visited pages with visit counts and owners. Fails if either output path exists."""
    files.require_absent(spark, intermediate, output)
    visit_counts = materialize(pages.count_page_visits(read_activity(spark, activity)))
    top_pages = pages.top_pages_labelled(
        visit_counts, read_profiles(spark, profiles), k
    )
    return _write_top_list(visit_counts, top_pages, intermediate, output)


def top_pages_from_text(
    spark: SparkSession,
    activity: str,
    profiles: str,
    intermediate: str,
    output: str,
    *,
    k: int = TOP_PAGES,
) -> DataFrame:
    """List the most visited pages of raw text, skipping headers and malformed lines. Fails if either folder exists."""
    files.require_absent(spark, intermediate, output)
    visit_counts = materialize(
        pages.count_page_visits_from_text(read_raw_lines(spark, activity))
    )
    top_pages = pages.top_pages_in_text(
        visit_counts, read_raw_lines(spark, profiles), k
    )
    return _write_top_list(visit_counts, top_pages, intermediate, output)


def top_pages_all(
    spark: SparkSession,
    activity: str,
    profiles: str,
    output: str,
    *,
    k: int = TOP_PAGES,
) -> DataFrame:
    """List the top pages among those with a profile or visits; write all candidates as intermediate output."""
    activity_df = read_activity(spark, activity, fail_if_missing("what_page"))
    candidates = materialize(
        pages.page_candidates(
            activity_df, read_profiles(spark, profiles, fail_if_missing("job_title"))
        )
    )
    top_pages = pages.rank_by_visits(candidates, k).drop("visits")
    _write_with_intermediate(candidates, _sort_by_rank(top_pages), output)
    return top_pages


def top_pages_known(
    spark: SparkSession,
    activity: str,
    profiles: str,
    output: str,
    *,
    k: int = TOP_PAGES,
) -> DataFrame:
    """Select the most visited pages, then keep those with a matching profile."""
    return _write_extract(
        pages.top_pages_with_profiles(
            read_activity(spark, activity), read_profiles(spark, profiles), k
        ),
        output,
    )


def users_with_hobby(
    spark: SparkSession, profiles: str, output: str, *, hobby: str = DEFAULT_HOBBY
) -> DataFrame:
    """List users with the given hobby, ignoring case and padding."""
    users = hobbies.users_with_hobby(
        read_profiles(spark, profiles, skip_if_missing("hobby")), hobby
    )
    return _write_report(users.drop("id"), output)


def users_with_hobby_exact(
    spark: SparkSession, profiles: str, output: str, *, hobby: str = DEFAULT_HOBBY
) -> DataFrame:
    """List users whose hobby exactly matches the given string."""
    return _write_extract(
        hobbies.users_with_exact_hobby(read_profiles(spark, profiles), hobby).drop(
            "id"
        ),
        output,
    )


def users_with_hobby_sorted(
    spark: SparkSession, profiles: str, output: str, *, hobby: str = DEFAULT_HOBBY
) -> DataFrame:
    """List users with the given hobby, sorted by nickname."""
    users = materialize(
        hobbies.hobby_directory(
            read_profiles(spark, profiles, skip_if_missing("hobby")), hobby
        )
    )
    # Include id in the sort key so a skewed nickname can be split across several part files.
    write_text(
        users.orderBy("place", "id").drop("place", "id"), output, TAB, replace=True
    )
    return users.drop("id")


def follower_count_all(
    spark: SparkSession, follows: str, profiles: str, output: str
) -> DataFrame:
    """Count followers for every profile and for every followed id without a profile."""
    edges = read_follows(spark, follows, fail_if_missing("id2"))
    counts = followers.followers_for_all_ids(
        edges, read_profiles(spark, profiles, fail_if_missing("nick_name"))
    )
    return _write_report(counts.drop("id"), output)


def follower_count_known(
    spark: SparkSession, follows: str, profiles: str, output: str
) -> DataFrame:
    """Count followers per profile, including profiles with none."""
    counts = followers.followers_per_profile(
        read_follows(spark, follows), read_profiles(spark, profiles)
    )
    return _write_extract(counts.select("nick_name", "followers"), output)


def following_count(
    spark: SparkSession, follows: str, profiles: str, output: str
) -> DataFrame:
    """Count outgoing follows per profile, including profiles with none."""
    counts = followers.follows_made_per_profile(
        read_follows(spark, follows), read_profiles(spark, profiles)
    )
    return _write_extract(counts.select("nick_name", "follows_made"), output)


def user_access_stats(spark: SparkSession, activity: str, output: str) -> DataFrame:
    """Count actions and distinct pages accessed per user."""
    return _write_report(
        engagement.user_access_stats(
            read_activity(spark, activity, fail_if_missing("what_page"))
        ),
        output,
    )


def page_access_stats(spark: SparkSession, activity: str, output: str) -> DataFrame:
    """Count actions and distinct users per page."""
    return _write_extract(
        pages.page_access_stats(read_activity(spark, activity)), output
    )


def popular_among_followed(spark: SparkSession, follows: str, output: str) -> DataFrame:
    """Find ids with more followers than the average followed id; write all counts as intermediate output."""
    counts = materialize(
        followers.followers_per_id(read_follows(spark, follows, fail_if_missing("id2")))
    )
    popular = followers.filter_above_average(counts).select("id")
    _write_with_intermediate(counts, popular.withColumn("empty_value", lit("")), output)
    return popular


def popular_among_profiles(
    spark: SparkSession, follows: str, profiles: str, output: str
) -> DataFrame:
    """Find profiles with more followers than the average over all profiles."""
    files.require_absent(spark, output)
    popular = followers.popular_among_profiles(
        read_follows(spark, follows), read_profiles(spark, profiles)
    ).drop("id")
    write_text(popular, output, COMMA, replace=False)
    return popular


def outdated_fixed_cutoff(
    spark: SparkSession,
    activity: str,
    profiles: str,
    output: str,
    *,
    cutoff: int = staleness.CUTOFF,
) -> DataFrame:
    """Find users with no activity since the cutoff, including those who were never active."""
    activity_df = read_activity(spark, activity, fail_if_unparseable("action_time"))
    users = read_profiles(spark, profiles, fail_if_missing("nick_name"))
    return _write_report(
        staleness.find_outdated_by_cutoff(activity_df, users, cutoff), output
    )


def outdated_relative(
    spark: SparkSession,
    activity: str,
    profiles: str,
    output: str,
    *,
    windows: Sequence[int] = staleness.WINDOWS,
) -> DataFrame:
    """Find profiles inactive during each lookback window ending at the latest action; write one directory per window."""
    files.require_absent(spark, output)
    activity_df = read_activity(spark, activity)
    users = read_profiles(spark, profiles)
    outdated = materialize(
        staleness.find_outdated_by_window(activity_df, users, windows)
    )
    for window in set(windows):
        window_df = outdated.filter(col("window_ticks") == window).drop("window_ticks")
        write_text(window_df, f"{output}/window_ticks={window}", COMMA, replace=False)
    return outdated


def one_way_same_region(
    spark: SparkSession, follows: str, profiles: str, output: str
) -> DataFrame:
    """Find users who follow someone in their own region and are not followed back."""
    edges = read_follows(spark, follows)
    users = read_profiles(spark, profiles)
    return _write_extract(reciprocity.one_way_same_region(edges, users), output)
