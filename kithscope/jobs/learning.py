"""Training jobs. Each writes ``result``, plus ``model.txt`` and/or ``quality.txt``, to its output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithscope.jobs.centre_files import load_saved_centres, save_centres
from kithscope.operators.learning import (
    forecasts,
    hobby_inference,
    recommendations,
    segments,
)
from kithscope.operators.learning.logistic import (
    AS_OF,
    HORIZON,
    Forecast,
    LogisticModel,
    evaluate_forecast,
)
from kithscope.plans.workspace import materialize
from kithscope.sources.inputs import read_activity, read_follows, read_profiles
from kithscope.sources.sinks import read_summary, write_summary, write_table

RESULT = "result"
MODEL = "model.txt"
QUALITY = "quality.txt"
CENTRES = "centres"


def _save_model(spark: SparkSession, output: str, model: LogisticModel) -> None:
    write_summary(
        spark, f"{output}/{MODEL}", {"intercept": model.intercept, **model.weights}
    )


def _load_coefficients(spark: SparkSession, output: str) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in read_summary(spark, f"{output}/{MODEL}").items()
    }


def load_model(spark: SparkSession, output: str) -> LogisticModel:
    """Load the model saved by a forecast or recommendation job."""
    weights = _load_coefficients(spark, output)
    return LogisticModel(weights.pop("intercept"), weights)


def _save_forecast(
    spark: SparkSession, output: str, forecast: Forecast, score_col: str, label_col: str
) -> DataFrame:
    predictions = write_table(forecast.rows, f"{output}/{RESULT}")
    _save_model(spark, output, forecast.model)
    write_summary(
        spark,
        f"{output}/{QUALITY}",
        evaluate_forecast(predictions, score_col, label_col),
    )
    return predictions


def forecast_inactivity(
    spark: SparkSession,
    activity: str,
    follows: str,
    profiles: str,
    output: str,
    *,
    as_of: int = AS_OF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict which users will become inactive, based on their behaviour before `as_of`."""
    tables = (
        read_activity(spark, activity),
        read_follows(spark, follows),
        read_profiles(spark, profiles),
    )
    return _save_forecast(
        spark,
        output,
        forecasts.inactivity_forecast(*tables, as_of, horizon),
        "risk",
        "went_quiet",
    )


def forecast_follow_backs(
    spark: SparkSession,
    follows: str,
    profiles: str,
    output: str,
    *,
    as_of: int = AS_OF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict which follows that are one-way at `as_of` will be reciprocated."""
    tables = read_follows(spark, follows), read_profiles(spark, profiles)
    forecast = forecasts.follow_back_forecast(*tables, as_of, horizon)
    return _save_forecast(spark, output, forecast, "score", "followed_back")


def recommend_pages(
    spark: SparkSession,
    activity: str,
    output: str,
    *,
    k: int = 10,
    as_of: int = AS_OF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Recommend unvisited pages from visit history, and compare hits on later visits with a popularity baseline."""
    activity_df = read_activity(spark, activity)
    result = recommendations.recommend_pages(activity_df, k, as_of, horizon)
    recommendations_df = write_table(result.rows, f"{output}/{RESULT}")
    _save_model(spark, output, result.model)
    holdout_df = activity_df.filter(col("action_time") >= as_of)
    hit_counts = recommendations.count_hits(
        holdout_df, hits=recommendations_df, baseline_hits=result.baseline
    )
    write_summary(spark, f"{output}/{QUALITY}", hit_counts)
    return recommendations_df


def infer_hobbies(
    spark: SparkSession, profiles: str, follows: str, output: str
) -> DataFrame:
    """Infer missing hobbies from users' contacts, and measure the accuracy on held-out profiles."""
    users = read_profiles(spark, profiles)
    predictions = write_table(
        hobby_inference.infer_hobbies(users, read_follows(spark, follows)),
        f"{output}/{RESULT}",
    )
    write_summary(
        spark,
        f"{output}/{QUALITY}",
        hobby_inference.held_out_accuracy(predictions, users),
    )
    return predictions


def segment_users(
    spark: SparkSession,
    profiles: str,
    follows: str,
    activity: str,
    output: str,
    *,
    k: int = 6,
    model: str | None = None,
) -> DataFrame:
    """Segment users by usage. Set `model` to a previous run's output directory to reuse its model without refitting."""
    tables = (
        read_profiles(spark, profiles),
        read_follows(spark, follows),
        read_activity(spark, activity),
    )
    usage_counts = materialize(segments.compute_usage_counts(*tables))
    if model:
        fitted = segments.SegmentModel(
            _load_coefficients(spark, model),
            load_saved_centres(spark, f"{model}/{CENTRES}"),
        )
    else:
        fitted = segments.fit_segment_model(usage_counts, k)
    write_summary(spark, f"{output}/{MODEL}", fitted.scale)
    save_centres(spark, f"{output}/{CENTRES}", fitted.centres)
    return write_table(
        segments.assign_segments(usage_counts, fitted), f"{output}/{RESULT}"
    )
