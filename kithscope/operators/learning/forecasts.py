"""User churn and follow-back prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, log1p

from kithscope.functions.text import normalize_label
from kithscope.operators.engagement import SESSION_GAP, activity_spans
from kithscope.operators.learning.logistic import AS_OF, HORIZON, Forecast, fit_logistic
from kithscope.operators.network import (
    symmetrize_edges,
    build_undirected_edges,
    with_endpoint_attributes,
)
from kithscope.operators.staleness import get_active_ids
from kithscope.plans.workspace import materialize


def inactivity_forecast(
    activity: DataFrame,
    follows: DataFrame,
    profiles: DataFrame,
    as_of: int = AS_OF,
    horizon: int = HORIZON,
) -> Forecast:
    """Predict how likely each user active before `as_of` is never to act again, as (by_who, risk, went_quiet)."""
    history = activity.filter(col("action_time") < as_of)
    training = _build_user_examples(
        history, follows, profiles, as_of - horizon, horizon
    )
    model = fit_logistic(
        training, training.drop("by_who", "went_quiet").columns, "went_quiet"
    )
    users = _build_user_examples(activity, follows, profiles, as_of, horizon)
    return Forecast(
        users.select("by_who", model.probability().alias("risk"), "went_quiet"), model
    )


def _build_user_examples(
    activity: DataFrame,
    follows: DataFrame,
    profiles: DataFrame,
    cutoff: int,
    horizon: int,
) -> DataFrame:
    """Build per-user features from before `cutoff`, labelled `went_quiet` if `activity` has no later action by them."""
    activity_stats = (
        activity_spans(activity.filter(col("action_time") < cutoff), SESSION_GAP)
        .groupBy(col("by_who").alias("id"))
        .agg(
            count("*").alias("spans"),
            count_if(col("last_time") >= cutoff - horizon).alias("recent_spans"),
            (float(cutoff) - F.max("last_time")).alias("idle"),
            (float(cutoff) - F.min("first_time")).alias("tenure"),
        )
    )
    follow_stats = (
        follows.filter(col("date_of_relation") < cutoff)
        .groupBy(col("id1").alias("id"))
        .agg(
            count("*").alias("follows"),
            count_if(col("date_of_relation") >= cutoff - horizon).alias(
                "recent_follows"
            ),
        )
    )
    return (
        activity_stats.join(follow_stats, "id", "left")
        .join(profiles.select("id", lit(True).alias("has_profile")), "id", "left")
        .join(get_active_ids(activity, cutoff), "id", "left")
        .fillna({"follows": 0, "recent_follows": 0, "has_profile": False})
        .select(
            col("id").alias("by_who"),
            col("is_active").isNull().alias("went_quiet"),
            *[
                log1p(name).alias(f"log_{name}")
                for name in ("spans", "recent_spans", "follows", "recent_follows")
            ],
            *[
                log1p(col(name) / SESSION_GAP).alias(f"log_{name}")
                for name in ("idle", "tenure")
            ],
            log1p(col("idle") * col("spans") / col("tenure")).alias("log_missed_spans"),
            "has_profile",
        )
    )


def follow_back_forecast(
    follows: DataFrame, profiles: DataFrame, as_of: int = AS_OF, horizon: int = HORIZON
) -> Forecast:
    """Predict follow-backs for follows still unreciprocated at `as_of`, as (id1, id2, score, followed_back)."""
    edges = symmetrize_edges(
        materialize(
            build_undirected_edges(follows.dropna(subset="date_of_relation")).drop(
                "n1", "n2"
            )
        )
    )
    training = _build_follow_examples(edges, profiles, as_of - horizon).withColumn(
        "followed_back", coalesce(col("returned_at") < as_of, lit(False))
    )
    model = fit_logistic(
        training,
        training.drop("id1", "id2", "returned_at", "followed_back").columns,
        "followed_back",
    )
    predictions = _build_follow_examples(edges, profiles, as_of).select(
        "id1",
        "id2",
        model.probability().alias("score"),
        col("returned_at").isNotNull().alias("followed_back"),
    )
    return Forecast(predictions, model)


def _build_follow_examples(
    edges: DataFrame, profiles: DataFrame, cutoff: int
) -> DataFrame:
    """Return follows unreciprocated at `cutoff`, with features from before then and the date of any follow-back."""
    is_following, is_followed = (
        coalesce(col(name) < cutoff, lit(False)) for name in ("since1", "since2")
    )
    degrees = edges.groupBy(col("id1").alias("id")).agg(
        count_if(is_following).alias("follows"),
        count_if(is_followed).alias("followers"),
        count_if(is_following & is_followed).alias("friends"),
    )
    attributes = profiles.select(
        "id", "region_code", normalize_label("hobby").alias("hobby")
    )
    users = materialize(degrees.join(attributes, "id", "left"))
    return with_endpoint_attributes(
        edges.filter(is_following & ~is_followed), users
    ).select(
        "id1",
        "id2",
        col("since2").alias("returned_at"),
        log1p((float(cutoff) - col("since1")) / SESSION_GAP).alias("log_wait"),
        *[
            log1p(name + suffix).alias(f"log_{name}{suffix}")
            for name in ("follows", "followers")
            for suffix in "12"
        ],
        ((col("friends2") + 1) / (col("followers2") + 2)).alias("return_habit"),
        expr("(region_code1 = region_code2) IS TRUE AS same_region"),
        expr("(hobby1 = hobby2) IS TRUE AS same_hobby"),
    )
