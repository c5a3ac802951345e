"""Infer a user's hobby from their neighbours in the follow graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, desc

from kithscope.functions.text import normalize_label
from kithscope.operators.network import symmetrize_edges
from kithscope.plans.ranking import get_top_k_per_group
from kithscope.plans.skew import lookup_join

# One in this many profiles with a hobby is held out to measure accuracy.
HOLD_OUT_EVERY = 5


def _split_holdout(
    profiles: DataFrame, hold_out_every: int
) -> tuple[DataFrame, DataFrame]:
    normalized = profiles.select(
        "id", "region_code", normalize_label("hobby").alias("hobby")
    )
    is_target = col("hobby").isNull() | (col("id") % hold_out_every == 0)
    return normalized.filter(~is_target), normalized.filter(
        is_target
    ).withColumnRenamed("hobby", "actual_hobby")


def _most_common_hobby(training: DataFrame) -> Column:
    return (
        training.groupBy("hobby")
        .count()
        .orderBy(desc("count"), "hobby")
        .limit(1)
        .select("hobby")
        .scalar()
    )


def infer_hobbies(
    profiles: DataFrame, follows: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Return (id, actual_hobby, predicted_hobby) for profiles that have no hobby or are held out.

    Predicts by plurality vote over the known hobbies of a user's neighbours in either direction, breaking ties
    by overall frequency. Without labelled neighbours, falls back to the regional mode, then the global mode.
    """
    training, targets = _split_holdout(profiles, hold_out_every)
    edges = symmetrize_edges(follows.select("id1", "id2")).toDF("id", "contact")
    neighbours = lookup_join(edges, targets.select("id"), "id")
    neighbours = lookup_join(
        neighbours,
        training.selectExpr("id AS contact", "hobby"),
        "contact",
        skew_of=edges,
    )
    votes = neighbours.groupBy("id", "hobby").agg(
        count_distinct("contact").alias("votes")
    )
    votes = lookup_join(
        votes, training.groupBy("hobby").count(), "hobby", skew_of=training
    )
    neighbour_modes = get_top_k_per_group(
        votes, "id", 1, desc("votes"), desc("count"), "hobby"
    )
    region_counts = training.groupBy("region_code", "hobby").count()
    region_modes = get_top_k_per_group(
        region_counts, "region_code", 1, desc("count"), "hobby"
    )
    prediction = coalesce("of_contacts", "of_region", _most_common_hobby(training))
    return (
        lookup_join(
            targets,
            region_modes.selectExpr("region_code", "hobby AS of_region"),
            "region_code",
            "left",
        )
        .join(neighbour_modes.selectExpr("id", "hobby AS of_contacts"), "id", "left")
        .select("id", "actual_hobby", prediction.alias("predicted_hobby"))
    )


def held_out_accuracy(
    predictions: DataFrame, profiles: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> dict:
    """Return the holdout accuracy of the predictions and of a baseline that always predicts the most common hobby."""
    training, _ = _split_holdout(profiles, hold_out_every)
    held_out = predictions.dropna(subset="actual_hobby").withColumn(
        "commonest", _most_common_hobby(training)
    )
    metrics = held_out.selectExpr(
        "count(*) AS held_out",
        "avg(double(predicted_hobby = actual_hobby)) AS accuracy",
        "avg(double(commonest = actual_hobby)) AS baseline_accuracy",
    )
    return metrics.first().asDict()
