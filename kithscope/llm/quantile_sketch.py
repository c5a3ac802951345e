"""A mergeable quantile sketch stored as rows of logarithmic bucket counts (DDSketch, Masson et al. 2019).

Merging sums the counts, so a sketch does not depend on row order or partitioning, and sketches from
separate runs can be merged incrementally. Each group needs a few hundred rows regardless of its size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, percentile, when

RELATIVE_ERROR = 0.01
SMALLEST_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Sketch non-negative values as (*group_cols, bucket, n). Values below `SMALLEST_VALUE` are zero (null bucket)."""
    bucket = when(
        col(value_col) >= SMALLEST_VALUE,
        ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge unioned sketches of the same or finer granularity into one sketch per group."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: list[str], **probabilities: float
) -> DataFrame:
    """Return each group's count `n` and the named quantiles, each within `RELATIVE_ERROR` of its true value."""
    bucket_value = coalesce(
        F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (2 / (_BUCKET_GROWTH_FACTOR + 1)),
        lit(0.0),
    )
    quantile_exprs = [
        percentile(bucket_value, probability, col("n")).alias(name)
        for name, probability in probabilities.items()
    ]
    return sketches_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantile_exprs)
