"""Logistic regression with out-of-time evaluation.

To avoid data leakage, a forecast at time T must not use data later than T. The model is trained on features
from one `HORIZON` earlier, whose labels were known by T, and is then applied to the features at T.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit, var_pop

from kithscope.plans.shapes import create_local_df
from kithscope.plans.workspace import materialized

AS_OF = 800_000
HORIZON = 200_000

_RIDGE = 1e-5
_ANCHOR_WEIGHT = 0.01
_DECIMALS = 6
_RUNAWAY = 1e3

# Spark initializes a heavily weighted row's prediction at its label, which makes Newton's method overshoot.
# Only relative weights affect the result, and scaling them down starts every row at a probability of 0.5.
_WEIGHT_UNIT = 2.0**-50


class LogisticModel(NamedTuple):
    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = [
            col(name).cast("double") * weight for name, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


class Forecast(NamedTuple):
    rows: DataFrame
    model: LogisticModel


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, copies: str | None = None
) -> LogisticModel:
    """Fit a logistic regression for the boolean `label`. `copies` names an optional frequency weight column.

    Four low-weight pseudo-observations keep the fit well defined when the training data is empty, constant or
    single-class. Coefficients are rounded so that scores do not depend on task completion order.
    """
    schema = "features array<double>, label double, weight double"
    pseudo_rows = [
        ([value] * len(features), target, _ANCHOR_WEIGHT)
        for value in (0.0, 1.0)
        for target in (0.0, 1.0)
    ]
    *feature_columns, label_column = [
        col(name).cast("double") for name in (*features, label)
    ]
    training = create_local_df(examples.sparkSession, pseudo_rows, schema).coalesce(1)
    training = training.union(
        examples.select(array(*feature_columns), label_column, copies or lit(1))
    )
    with materialized(training) as materialized_training:
        model = _solve(
            materialized_training.withColumn(
                "features", array_to_vector(col("features"))
            )
        )
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LogisticModel(round(model.intercept, _DECIMALS), weights)


def _solve(training: DataFrame):
    """Fit with Newton's method, which needs few passes. If it diverges, fall back to the slower but stable L-BFGS."""
    params = {"family": "binomial", "regParam": _RIDGE, "weightCol": "weight"}
    scaled = training.withColumn("weight", col("weight") * _WEIGHT_UNIT)
    model = GeneralizedLinearRegression(tol=1e-4, **params).fit(scaled)
    if all(abs(value) < _RUNAWAY for value in (model.intercept, *model.coefficients)):
        return model
    return LogisticRegression(standardization=False, **params).fit(training)


def evaluate_forecast(
    scored: DataFrame, score: str, label: str
) -> dict[str, float | None]:
    """Return the row count, ROC AUC, and mean squared errors of the forecast and of the best constant baseline."""
    predictions = scored.select(
        col(score).alias("rawPrediction"), col(label).cast("double").alias("label")
    )
    metrics = predictions.agg(
        count("*").alias("rows"),
        avg((col("rawPrediction") - col("label")) ** 2).alias("mean_squared_error"),
        var_pop("label").alias("constant_mean_squared_error"),
    ).first()
    has_both_classes = bool(metrics["constant_mean_squared_error"])
    auc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
