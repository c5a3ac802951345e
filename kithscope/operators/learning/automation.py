"""Unsupervised detection of bots and crawlers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from kithscope.functions.ticks import period_index
from kithscope.operators.network import distinct_follows, is_view
from kithscope.plans.workspace import materialize

_TICKS_PER_HOUR = 3600

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816
_MIN_DEVIATION = 0.25

# Only the part of a signal's z-score above this threshold counts as evidence.
_Z_SCORE_THRESHOLD = 2.5
_NO_PROFILE_EVIDENCE = 0.25
_EVIDENCE_AT_EVEN_ODDS = 2.5

# Real users who follow nobody also visit only unfollowed pages, so this signal must not flag an account alone.
_MAX_STRANGER_EVIDENCE = 1.0

# Ratios over small samples can be extreme by chance, so they are down-weighted below this many actions.
_ACTIONS_FOR_FULL_CONFIDENCE = 50
_RATIO_SIGNALS = ("repeats_pages", "only_views", "visits_strangers")


def _build_behaviour_features(activity: DataFrame, follows: DataFrame) -> DataFrame:
    hour = period_index("action_time", _TICKS_PER_HOUR).alias("hour")
    actions = activity.select(
        "action_id", "by_who", "what_page", hour, is_view().alias("is_view")
    )
    actions = materialize(actions.dropna(subset="by_who").distinct())
    followed = distinct_follows(follows).selectExpr(
        "id1 AS by_who", "id2 AS what_page", "true AS followed"
    )
    page_stats = (
        actions.groupBy("by_who", "what_page")
        .agg(count("*").alias("n"), count_if(~col("is_view")).alias("follow_ups"))
        .join(followed, ["by_who", "what_page"], "left")
        .groupBy("by_who")
        .agg(
            F.sum("n").alias("actions"),
            F.sum("follow_ups").alias("follow_ups"),
            count("what_page").alias("distinct_pages"),
            count("followed").alias("followed_pages"),
        )
    )
    hourly = actions.dropna(subset="hour").groupBy("by_who", "hour").count()
    time_stats = hourly.groupBy("by_who").agg(
        count("*").alias("active_hours"), F.max("count").alias("busiest_hour")
    )
    return page_stats.join(time_stats, "by_who", "left").fillna(
        0, ["active_hours", "busiest_hour"]
    )


def automated_accounts(
    activity: DataFrame, follows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return a bot score from 0 to 1 for each user with activity, with its features and top signal (`main_sign`).

    Five log-scale signals are converted to robust z-scores, using the median and a standard deviation
    estimated from percentiles so that bots do not inflate it. A very active person is a mild outlier
    on one or two signals; `is_automated` requires one extreme signal or several strong ones.
    """
    features = materialize(_build_behaviour_features(activity, follows))
    signals = {
        "bursts": log1p("busiest_hour"),
        "never_rests": log1p("active_hours"),
        "repeats_pages": log1p("actions") - log1p("distinct_pages"),
        "only_views": log1p("actions") - log1p("follow_ups"),
        "visits_strangers": log1p("distinct_pages") - log1p("followed_pages"),
    }
    percentiles = features.agg(
        *[percentile_approx(signal, [0.5, 0.9]) for signal in signals.values()]
    ).first()
    excess = {}
    for (name, signal), signal_percentiles in zip(signals.items(), percentiles):
        median, p90 = signal_percentiles or (0.0, 0.0)
        stddev = max((p90 - median) / _P90_Z_SCORE, _MIN_DEVIATION)
        weight = (
            least(col("actions") / _ACTIONS_FOR_FULL_CONFIDENCE, lit(1.0))
            if name in _RATIO_SIGNALS
            else 1
        )
        excess[name] = greatest(
            (signal - median) * weight / stddev - _Z_SCORE_THRESHOLD, lit(0.0)
        )
    excess["visits_strangers"] = least(
        excess["visits_strangers"], lit(_MAX_STRANGER_EVIDENCE)
    )
    top_signal = greatest(
        *[
            struct(excess[name].alias("excess"), lit(name).alias("name"))
            for name in signals
        ]
    )
    evidence = sum(
        excess.values(), when(col("has_profile"), 0.0).otherwise(_NO_PROFILE_EVIDENCE)
    )
    return (
        features.join(
            profiles.selectExpr("id AS by_who", "true AS has_profile"), "by_who", "left"
        )
        .fillna({"has_profile": False})
        .withColumn("main_sign", when(top_signal["excess"] > 0, top_signal["name"]))
        .withColumn("score", evidence / (evidence + _EVIDENCE_AT_EVEN_ODDS))
        .withColumn("is_automated", col("score") > 0.5)
    )
