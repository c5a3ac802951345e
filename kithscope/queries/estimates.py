"""Queries based on sketches and ML models. They have error bounds or measured accuracy instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.jobs import learning, upkeep
from kithscope.operators import pages, sketches
from kithscope.operators.learning import automation
from kithscope.plans.workspace import new_scratch_path
from kithscope.queries.dataset import paths, read


def approx_page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per page from persisted daily sketches."""
    daily_sketches = upkeep.summarize_audiences(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )
    return sketches.estimate_page_audience(daily_sketches)


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages with at least 0.2% of all visits, without counting every page."""
    return sketches.find_heavy_hitter_pages(*read(spark, data_dir, "activity_log"))


def approx_idle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user idle-time quantiles per region, to help choose the cutoff for outdated profiles."""
    return sketches.idle_time_quantiles(
        *read(spark, data_dir, "activity_log", "user_profiles")
    )


def approx_two_step_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's two-hop reach through followers and their followers."""
    return sketches.estimate_two_hop_reach(*read(spark, data_dir, "follow_edges"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by follows, followers, actions and visits received."""
    input_paths = paths(data_dir, "user_profiles", "follow_edges", "activity_log")
    return learning.segment_users(spark, *input_paths, new_scratch_path(spark))


def inactivity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted churn risk as of tick 800,000, with the actual outcome."""
    input_paths = paths(data_dir, "activity_log", "follow_edges", "user_profiles")
    return learning.forecast_inactivity(spark, *input_paths, new_scratch_path(spark))


def follow_back_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-back probability of each one-way follow as of tick 800,000, with the actual outcome."""
    return learning.forecast_follow_backs(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark)
    )


def hobby_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a hobby for profiles that lack one and for a 20% holdout of the rest."""
    return learning.infer_hobbies(
        spark,
        *paths(data_dir, "user_profiles", "follow_edges"),
        new_scratch_path(spark)
    )


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unvisited pages per user, training on visits before tick 800,000."""
    return learning.recommend_pages(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


def automated_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active user for bot or crawler behaviour."""
    return automation.automated_accounts(
        *read(spark, data_dir, "activity_log", "follow_edges", "user_profiles")
    )


def top_pages_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages, excluding visits from accounts flagged as automated."""
    activity, follows, profiles = read(
        spark, data_dir, "activity_log", "follow_edges", "user_profiles"
    )
    bot_accounts = automation.automated_accounts(activity, follows, profiles).filter(
        "is_automated"
    )
    return pages.top_pages_excluding(activity, profiles, bot_accounts)
