"""Single-pass detection of frequent values (heavy hitters) in bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

_NUM_MERGE_GROUPS = 512


def find_frequent_values(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Return (value, estimate, total) for values estimated to make up at least `min_share` of the non-null rows.

    Each task builds a frequent-items sketch. The estimation error is at most a quarter of
    ``min_share * total``, regardless of row order. Sketches are merged in two stages, so the final
    task reads at most a few hundred of them, regardless of the number of input partitions.
    """
    max_items_returned = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    return (
        df.select(column.alias("value"))
        .dropna()
        .groupBy((spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Combining zero sketches fails. Unlike a global aggregate, a constant key yields no group on empty input.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_returned}))", "total"
        )
        .select(col("item").alias("value"), col("count").alias("estimate"), "total")
        .filter(col("estimate") >= min_share * col("total"))
    )
