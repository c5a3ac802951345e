"""Sampling and order statistics for tables that are too large to sort in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from kithscope.llm.corpus import deterministic_uniform
from kithscope.plans.sizing import estimate_num_partitions
from kithscope.plans.workspace import materialize, materialized


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most `size` rows, taking those with the smallest hashes of `key`.

    Larger hashes are filtered out first, so the final task does not receive `size` rows from every partition.
    """
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    uniform_hash = deterministic_uniform(0, key)
    return (
        df.filter(uniform_hash <= (2 * size + 100) / max(num_keys, 1))
        .orderBy(uniform_hash)
        .limit(size)
    )


def nth_smallest(df: DataFrame) -> DataFrame:
    """Given (group, value, n) rows, return each group's n-th smallest value as a materialized (group, value) table.

    `n` is 1-based and constant within a group; groups where it is out of range are omitted. Rows are range
    partitioned and sorted, so a large group can span partitions and only per-partition counts are combined.
    """
    sorted_df = df.repartitionByRange(
        estimate_num_partitions(df), "group", "value"
    ).sortWithinPartitions("group", "value")
    with_ids = sorted_df.withColumns(
        {"range": spark_partition_id(), "row": monotonically_increasing_id()}
    )
    with materialized(with_ids) as indexed:
        range_stats = indexed.groupBy("group", "n", "range").agg(
            F.min("row").alias("first"), count("*").alias("rows")
        )
        preceding_rows = F.sum("rows").over(
            Window.partitionBy("group").orderBy("range")
        ) - col("rows")
        target_ids = (
            range_stats.withColumn("place", col("n") - preceding_rows)
            .filter(col("place").between(1, col("rows")))
            .select((col("first") + col("place") - 1).alias("row"))
        )
        return materialize(
            indexed.join(target_ids, "row", "left_semi").select("group", "value")
        )
